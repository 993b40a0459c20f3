"""Exact copies against a brute-force grouping of made-up texts, with pieces small enough that texts span many."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from strata.llm import copies

SCHEMA = "doc_id long, text string, keep_id long, n_bytes long, digest string"


def _texts():
    rng = random.Random(12)
    made = [" ".join(rng.choice(["a", "river", "größe", "漢字"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    made += [made[3]] * 60 + [made[4].replace(" ", "\n \t"), f" {made[4]}", f"{made[4]}\x0b", made[5] + "x", made[5] + "y"]
    return made + ["", None, " ", "\r\n", "\x1c", "\xa0", "a" * 4000, "a" * 4000, "a" * 3999 + "b"]


def _plain(text):
    return re.sub("[\x20\x09-\x0d]+", " ", text or "")


def _expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[_plain(text)].append(i)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return sorted(
        ((i, least(g := groups[_plain(t)]), len(g), sha256(_plain(t).encode()).hexdigest()) for i, t in rows), key=str
    )


@pytest.mark.parametrize("primes", [copies.PRIMES, (1, 1), (3, 5)])
@pytest.mark.parametrize("piece_bytes", [64, copies.PIECE])
def test_copies_equal_brute_force(spark, primes, piece_bytes):
    """Small primes make different texts share fingerprints, so that only the comparison tells them apart."""
    rows = list(enumerate(_texts()))
    rows += [(3, rows[3][1]), (3, rows[8][1]), (None, rows[3][1]), (None, "alone"), (None, None), (None, "alone")]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    found = copies.exact_copies(docs, piece_bytes, primes).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.digest) for r in found), key=str) == _expected(rows)
    kept = [r for r in found if r.kept]
    assert len({r.digest for r in kept}) == len(kept) == len({r.digest for r in found})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_kept_rows_are_whole_rows(spark):
    rows = list(enumerate(_texts())) + [(0, _texts()[0]), (1, "other")]
    docs = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    kept = copies.without_copies(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id, _plain(r.text)) for r in kept.collect())
    first = {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        first.setdefault(_plain(text), i)
    assert got == sorted((i, t) for t, i in first.items())
    assert copies.without_copies(docs.limit(0)).count() == 0


def test_pieces_combine_to_the_whole():
    data = bytes(random.Random(1).randrange(256) for _ in range(1000))
    whole, small = copies.Polynomial(1000), copies.Polynomial(7)
    found = (0, 0)
    for at in range(0, len(data), 7):
        piece = data[at : at + 7]
        found = tuple((h * pow(b, len(piece), p) + g) % p for h, g, b, p in zip(found, small.of(piece), copies.BASES, copies.PRIMES))
    want = tuple(sum(c * pow(b, len(data) - 1 - i, p) for i, c in enumerate(data)) % p for b, p in zip(copies.BASES, copies.PRIMES))
    assert found == whole.of(data) == want


def test_query_columns(spark, scratch):
    rows = list(enumerate(_texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = copies.document_copies(spark, scratch)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found.collect()), key=str) == _expected(rows)
