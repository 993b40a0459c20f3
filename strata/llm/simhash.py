"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

Each text gets a 64-bit fingerprint. Fingerprints link when they differ in few bits,
and a class is everything reachable over links. Equal fingerprints are merged first,
so a text with any number of copies counts once in the search.

Two fingerprints that differ in at most ``n`` bits agree on one of ``n + 1`` segments at least, so
each is placed once per segment, with all that share its bits there. Every such group gets a
vantage-point tree of its own: points lie inside or outside a ball around a vantage point, and by
the triangle inequality a partner of an inside point lies at most the link distance beyond
the ball's edge. Only points that near the edge go down both branches. Groups too large for one
task are split in the same way by Spark first.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.components import connected
from strata.llm.text import map_texts, settled, table, text_digest

SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 15
#: Fingerprints compared directly at a leaf of a tree, and how often Spark splits a group that is too large.
LEAF = 128
MAX_LEVELS = 30


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the word shingles, as a signed 64-bit number; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1]
    ends = ends[size - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        cut = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cut], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view(np.int64)[0])


def _segments(points: DataFrame, max_bits: int) -> DataFrame:
    """``fp`` once per segment, with ``part``, which tells the segment and its bits, and ``branch``, 1."""
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    parts = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        bits = F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1))
        parts.append(bits * (max_bits + 1) + i if max_bits else bits)
    return points.select("fp", F.explode(F.array(*parts)).alias("part"), F.lit(1).cast("long").alias("branch"))


def _split_large(placed: DataFrame, max_bits: int, group_size: int) -> DataFrame:
    """``placed`` with every group of more than ``group_size`` points split by balls around its own vantage points.

    A group that no ball makes smaller is left as it is after some attempts: its points lie so close
    together that few differ by more than the link distance.
    """
    key = ["part", "branch"]
    for level in range(MAX_LEVELS):
        vantage = F.min_by("fp", F.xxhash64("fp", F.lit(level))).alias("vantage")
        large = settled(placed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), vantage).where(F.col("n") > group_size))
        if large.isEmpty():
            break
        distance = F.bit_count(F.col("fp").bitwiseXOR(F.col("vantage")))
        far = placed.join(large, key, "left").withColumn("far", distance)
        edge = F.least(F.percentile_approx("far", 0.5), F.max("far") - 1).alias("edge")
        edges = far.where("vantage IS NOT NULL").groupBy(*key).agg(edge)
        inside, outside = F.col("branch") * 2, F.col("branch") * 2 + 1
        branches = (
            F.when(F.col("edge").isNull(), F.array("branch"))
            .when(F.col("far") <= F.col("edge") - max_bits, F.array(inside))
            .when(F.col("far") <= F.col("edge"), F.array(inside, outside))
            .otherwise(F.array(outside))
        )
        placed = settled(far.join(edges, key, "left").select("fp", "part", F.explode(branches).alias("branch")))
    return placed


def _leaf_classes(rest: np.ndarray, reach: int, found: list, heads: list) -> None:
    """Add each linked fingerprint with the first member of its class among ``rest``."""
    while rest.size:
        head, rest = rest[0], rest[1:]
        queue = [head]
        while queue and rest.size:
            near = np.bitwise_count(rest ^ queue.pop()) <= reach
            if near.any():
                new = rest[near]
                rest = rest[~near]
                queue.extend(new)
                found.append(new)
                heads.append(np.full(new.size, head))


def _tree_classes(points: np.ndarray, reach: int, found: list, heads: list) -> None:
    """As :func:`_leaf_classes`, over the leaves of a vantage-point tree of the distinct, unsigned ``points``."""
    if points.size > LEAF:
        far = np.bitwise_count(points ^ points[points.size // 2])
        edge = min(int(np.median(far)), int(far.max()) - 1)
        inside, outside = points[far <= edge], points[far > edge - reach]
        if outside.size < points.size:
            _tree_classes(inside, reach, found, heads)
            _tree_classes(outside, reach, found, heads)
            return
    _leaf_classes(points, reach, found, heads)


def links(points: DataFrame, max_bits: int = 2, group_size: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly the fingerprints ``fp`` connected by steps of ``max_bits`` or fewer."""
    placed = _split_large(_segments(points, max_bits), max_bits, group_size)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.hstack([rest, [c.to_numpy() for c in batch.columns]])
            new = np.flatnonzero((np.diff(rest[:2]) != 0).any(axis=0)) + 1
            ends = [*new.tolist(), *([rest.shape[1]] if batch is None else [])]
            starts = np.array([0, *ends], int)
            found, heads = [], []
            for start, size in zip(starts, np.diff(starts)):
                if size > 1:
                    group = rest[2, start : start + size].astype(np.uint64)
                    _tree_classes(np.unique(group), max_bits, found, heads)
            rest = rest[:, starts[-1] :]
            if found:
                ends = [pa.array(np.concatenate(c).view(np.int64)) for c in (found, heads)]
                yield pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    key = ["part", "branch"]
    grouped = placed.select(*key, "fp").repartition(*key).sortWithinPartitions(*key)
    return grouped.mapInArrow(search, "a long, b long")


def _classes(docs: DataFrame, keys: list[str], shingle_words: int, max_bits: int, group_size: int) -> DataFrame:
    """``keys`` and ``fp`` of every row, with ``first``, the least keys of its class; NULLs of the first key come last."""
    marked = settled(map_texts(docs, keys, lambda: lambda text: (fingerprint(text, shingle_words),), "fp long"))
    first = F.struct(F.col(keys[0]).isNull().alias("unnamed"), *keys)
    points = settled(marked.groupBy("fp").agg(F.min(first).alias("first")))
    rooted = points.join(connected(links(points, max_bits, group_size)), F.col("fp") == F.col("node"), "left")
    rooted = rooted.select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(least, "root").select("fp", F.col("least").alias("first"))
    return marked.join(named, "fp").select(*keys, "fp", "first")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, group_size: int = 50_000, id_col: str = "doc_id"
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fp`` and ``component_id``, the least id of its class.

    Texts without words share fingerprint 0 and are linked like any others. Repeated ids keep
    their rows. A NULL id never names a class unless all ids of the class are NULL.
    """
    found = _classes(docs, [id_col], shingle_words, max_bits, group_size)
    return found.select(id_col, "fp", F.col("first")[id_col].alias("component_id"))


def first_of_each_class(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, group_size: int = 50_000
) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that with the least id.

    Rows may share an id: of those with the least id and different texts one stays, and of those
    that repeat both id and text, the least. Rows with a NULL id all stay.
    """
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", "text", text_digest())
    found = _classes(texts, ["doc_id", "digest"], shingle_words, max_bits, group_size)
    heads = found.select("first.doc_id", "first.digest").distinct()
    packed = docs.select(F.struct("*").alias("row"), text_digest().alias("own"))
    met = (packed["row.doc_id"] == heads["doc_id"]) & (packed["own"] == heads["digest"])
    kept = packed.join(heads, met).groupBy("doc_id", "digest").agg(F.min("row").alias("row"))
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def document_fingerprint_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and class of near-duplicates of every document (three-word shingles, two bits)."""
    found = near_duplicates(table(spark, source_dir, "documents"), shingle_words=3, max_bits=2)
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
