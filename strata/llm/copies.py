"""Exact copies of texts, found by polynomial fingerprints and confirmed piece by piece.

A text's fingerprint is the value of a polynomial whose coefficients are its bytes, modulo two
primes. Fingerprints of neighbouring pieces combine: the left one is multiplied by the base to
the length of the right one, and the right one is added. So a huge text is cut into pieces that
different tasks fingerprint, and only numbers come together.

Texts of equal length and fingerprint are then compared for real: at each place, the least and
the greatest piece of the group must be the same. Spark finds both while it reads, so copies
merge where they lie, and no task holds a group or a whole text of it.

Texts count as equal when they are identical after each run of white space (space, tab, line
breaks, form feeds) became one space.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_documents, map_texts, settled, table

#: Bytes fingerprinted at a time. Texts above it are spread over tasks.
PIECE = 1 << 20
#: Largest primes below 2^31, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 654435769)


def normalise(text: bytes) -> bytes:
    """The text with each run of white space as one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


class Polynomial:
    """Fingerprints of byte strings of at most ``size`` bytes, modulo each of the primes."""

    def __init__(self, size: int, primes: tuple[int, int] = PRIMES):
        self.primes = primes
        self.powers = []
        for base, prime in zip(BASES, primes, strict=True):
            powers = np.ones(1, np.uint64)
            while powers.size <= size:
                powers = np.concatenate([powers, powers * np.uint64(pow(base, powers.size, prime)) % np.uint64(prime)])
            self.powers.append(powers[size::-1].copy())
        self.size = size

    def of(self, piece: bytes) -> tuple[int, int]:
        data = np.frombuffer(piece, np.uint8).astype(np.uint64)
        first = self.size + 1 - len(piece)
        return tuple(int(data @ powers[first:]) % prime for powers, prime in zip(self.powers, self.primes))


def _short(docs: DataFrame, piece_bytes: int, primes: tuple[int, int]) -> DataFrame:
    def make():
        polynomial = Polynomial(piece_bytes, primes)

        def derive(text: bytes) -> tuple:
            plain = normalise(text)
            return *polynomial.of(plain), len(plain), sha256(plain).hexdigest()

        return derive

    return map_texts(docs, ["doc_id"], make, "h0 long, h1 long, n_bytes long, digest string")


def _long(docs: DataFrame, piece_bytes: int, primes: tuple[int, int]) -> DataFrame:
    """As :func:`_short`, with the pieces of each text dealt out over tasks and combined in their order."""
    row = "row_no long, doc_id {}, n_bytes long, digest string".format(docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"].cast(pa.binary())):
                plain = normalise(text.as_py())
                same = [batch["row_no"][i : i + 1], batch["doc_id"][i : i + 1], pa.array([len(plain)], pa.int64())]
                same.append(pa.array([sha256(plain).hexdigest()]))
                for place, at in enumerate(range(0, len(plain), piece_bytes)):
                    new = [pa.array([place]), pa.array([plain[at : at + piece_bytes]], pa.binary())]
                    yield pa.RecordBatch.from_arrays([*same, *new], names=[*names, "place", "text"])

    names = ["row_no", "doc_id", "n_bytes", "digest"]
    numbered = docs.select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
    pieces = numbered.mapInArrow(cut, f"{row}, place long, text binary").repartition("row_no", "place")

    def make():
        polynomial = Polynomial(piece_bytes, primes)
        shift = lambda n: tuple(pow(base, n, prime) for base, prime in zip(BASES, primes))
        return lambda piece: (*polynomial.of(piece), *shift(len(piece)))

    hashed = map_texts(pieces, [*names, "place"], make, "h0 long, h1 long, s0 long, s1 long")
    parts = F.sort_array(F.collect_list(F.struct("place", "h0", "h1", "s0", "s1")))

    def combined(i: int):
        join = lambda left, right: (left * right[f"s{i}"] + right[f"h{i}"]) % F.lit(primes[i])
        return F.aggregate("parts", F.lit(0).cast("long"), join).alias(f"h{i}")

    whole = hashed.groupBy(*names).agg(parts.alias("parts"))
    return whole.select("doc_id", combined(0), combined(1), "n_bytes", "digest")


def fingerprints(docs: DataFrame, piece_bytes: int = PIECE, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """``doc_id``, fingerprint ``h0`` and ``h1``, ``n_bytes`` and SHA-256 ``digest`` of each row's normalised text."""
    huge = F.octet_length(F.coalesce("text", F.lit(""))) > piece_bytes
    docs = docs.select("doc_id", "text")
    return _short(docs.where(~huge), piece_bytes, primes).unionByName(_long(docs.where(huge), piece_bytes, primes))


def differing(docs: DataFrame, members: DataFrame, piece_bytes: int = PIECE) -> DataFrame:
    """Fingerprints (``h0``, ``h1``, ``n_bytes``) in ``members`` whose texts in ``docs`` aren't all the same."""
    key = ["h0", "h1", "n_bytes"]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, places, cuts = [], [], []
            for i, (text, digest) in enumerate(zip(batch["text"].cast(pa.binary()), batch["digest"])):
                plain = normalise(text.as_py() or b"")
                if sha256(plain).hexdigest() == digest.as_py():  # else the text of another row with this id
                    found = range(0, len(plain), piece_bytes)
                    kept += [i] * len(found)
                    places += [at // piece_bytes for at in found]
                    cuts += [plain[at : at + piece_bytes] for at in found]
            same = batch.select(key).take(pa.array(kept, pa.int64()))
            new = [pa.array(places, pa.int64()), pa.array(cuts, pa.binary())]
            yield pa.RecordBatch.from_arrays([*same.columns, *new], names=[*key, "place", "piece"])

    texts = docs.select(F.col("doc_id").alias("id"), "text")
    met = texts.join(members, texts["id"].eqNullSafe(members["doc_id"])).select(*key, "digest", "text")
    cut = met.mapInArrow(pieces, "h0 long, h1 long, n_bytes long, place long, piece binary")
    ends = cut.groupBy(*key, "place").agg(F.min("piece").alias("least"), F.max("piece").alias("greatest"))
    return ends.where("least <> greatest").select(*key).distinct()


def exact_copies(docs: DataFrame, piece_bytes: int = PIECE, primes: tuple[int, int] = PRIMES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``.

    Of equal texts one row is kept, that with the smallest id; a row with a NULL id only if all
    have one. Of rows that repeat both id and text, one is kept. A NULL text counts as empty.
    """
    key = ["h0", "h1", "n_bytes"]
    rows = settled(fingerprints(docs, piece_bytes, primes).withColumn("row_no", F.monotonically_increasing_id()))
    repeated = rows.groupBy(*key).count().where("count > 1").select(*key)
    members = rows.join(repeated, key).select("doc_id", *key, "digest").distinct()
    # Texts that share a fingerprint by chance are told apart by their digests.
    chance = settled(differing(docs, members, piece_bytes)).withColumn("chance", F.lit(True))
    told = F.when(F.col("chance"), F.col("digest")).otherwise("").alias("told")
    classed = rows.join(chance, key, "left").select(*rows.columns, told)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no")).alias("first")
    groups = classed.groupBy(*key, "told").agg(first, F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return classed.join(groups, [*key, "told"], "left").select(
        "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("first.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        "digest",
    )


def without_copies(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps."""
    kept = exact_copies(docs, **options).where("kept").select("doc_id", "digest")
    rows = map_documents(docs, lambda: lambda text: (sha256(normalise(text)).hexdigest(),), "found string")
    met = rows["row.doc_id"].eqNullSafe(kept["doc_id"]) & (rows["found"] == kept["digest"])
    # Rows that repeat both id and text all meet the one that is kept.
    return rows.join(kept, met).groupBy("doc_id", "digest").agg(F.first("row").alias("row")).select("row.*")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    found = exact_copies(table(spark, source_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
