"""Ranked search against scoring every document, on made-up texts and with tiny shards."""

from __future__ import annotations

import math
import random
import re

import pytest

from strata.llm import search

SPLIT = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return SPLIT.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute(docs, queries, k):
    held = [(i, _terms(t)) for i, t in docs if _terms(t)]
    n, total = len(held), sum(len(t) for _, t in held)
    found = []
    for item, text in queries:
        terms = set(_terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in terms}
        scored = []
        for i, words in held:
            m = 100 - 50 + 50 * len(words) * n // total
            tf = {t: words.count(t) for t in terms if t in words}
            score = sum(weight[t] * (1000000000 * f // (1000 * f + 20 * m)) for t, f in tf.items())
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(9)
    words = [f"{rng.choice(['Wort', 'mot', 'é', '漢'])}{i}" for i in range(150)]
    sentence = lambda n: rng.choice([" ", "-", "_"]).join(words[min(int(rng.expovariate(0.04)), 149)] for _ in range(n))
    docs = [(i, sentence(rng.randint(1, 60))) for i in range(500)]
    docs += [(500 + i, docs[7][1]) for i in range(40)] + [(600, None), (601, ""), (602, "-- \n"), (603, sentence(5000))]
    queries = [(i, sentence(rng.randint(1, 30))) for i in range(25)]
    return docs, queries + [(50, docs[7][1]), (51, None), (52, "?"), (53, "unseen words"), (54, docs[7][1].upper())]


@pytest.mark.parametrize("shard, block", [(search.SHARD_DOCS, search.BLOCK_BYTES), (37, 400)])
def test_ranking_equals_brute_force(spark, tables, monkeypatch, shard, block):
    monkeypatch.setattr(search, "SHARD_DOCS", shard)
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    docs, queries = tables
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, length int")
    found = search.search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _brute(docs, queries, 10)


def test_pairs_tighten_the_bounds(tables):
    import numpy as np
    import pyarrow as pa

    # Two terms that never meet in a document: together they add no more than one of them.
    counted = pa.table({"doc_id": [1, 2], "length": [1, 1], "terms": [[0], [1]], "times": [[1], [1]]})
    shard = search.Shard(counted, np.array([5, 4]), 2, 2)
    alone = shard.bounds([0, 1])[0]
    shard.add_pairs([[0, 1]])
    assert shard.bounds([0, 1])[0] == shard.most[0] < alone


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert search.search(none, queries).count() == 0
    some = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert search.search(some, queries.limit(0)).count() == 0
    assert [tuple(r) for r in search.search(some, queries).collect()] == _brute([(1, "word")], [(1, "word")], 50)
