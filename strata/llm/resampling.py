"""Importance resampling of documents towards a target corpus.

Two models, of hashed word unigrams and bigrams, give each text's likelihood under the target
and under the raw corpus. The logarithm of their ratio is its importance weight. Adding Gumbel
noise to the weights and taking the largest sums draws documents without replacement in
proportion to their weights.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts, settled, table, text_digest
from strata.operators.keys import surrogate_key

BUCKETS = 1 << 16
_WORDS_AND_MARKS = re.compile(rb"[0-9a-z\x80-\xff]+|[^\s0-9a-z\x80-\xff]")


def features(text: bytes) -> np.ndarray:
    """Buckets of the text's words, marks and pairs of neighbours, repeats included."""
    parts = _WORDS_AND_MARKS.findall(text.lower())
    one = np.fromiter(map(crc32, parts), np.uint64, len(parts))
    two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(32)
    return np.concatenate([one, two]) % np.uint64(BUCKETS)


def bucket_counts(docs: DataFrame, target: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all distinct texts, and in those of ``target``, a table of ids.

    One row of each text is marked by its id and digest, and joined to the texts once. Tasks add up
    both counts at the same time, so that only their sums are shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS))
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for start in range(0, len(texts), 100):
                found = [features(text.as_py() or b"").astype(np.int64) for text in texts[start : start + 100]]
                sizes = [f.size for f in found]
                for i, column in enumerate(("share", "aimed")):
                    each = np.repeat(batch[column].to_numpy()[start : start + 100], sizes)
                    total[i] += np.bincount(np.concatenate(found), each, BUCKETS)
        used = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], names=["bucket", "n", "aimed"])

    aims = target.select(F.col("doc_id").alias("id"), F.lit(True).alias("aimed")).distinct()
    rows = docs.select("doc_id", text_digest()).groupBy("doc_id", "digest").count()
    rows = rows.join(aims, F.col("doc_id") == F.col("id"), "left")
    # A row that is repeated as a whole counts in shares, so that they add up to one.
    first = F.min(F.struct("doc_id", "count")).alias("first")
    marks = rows.groupBy("digest").agg(first, F.coalesce(F.bool_or("aimed"), F.lit(False)).alias("aimed"))
    marks = marks.select(
        "digest",
        "first.doc_id",
        (share := 1.0 / F.col("first.count")).alias("share"),
        F.when(F.col("aimed"), share).otherwise(0.0).alias("aimed"),
    )
    texts = docs.select(F.col("doc_id").alias("id"), text_digest().alias("own"), "text")
    met = (texts["own"] == marks["digest"]) & texts["id"].eqNullSafe(marks["doc_id"])
    counted = texts.join(marks, met).select("text", "share", "aimed").mapInArrow(count, "bucket long, n double, aimed double")
    counts = np.zeros((2, BUCKETS))
    for bucket, *n in counted.groupBy("bucket").sum("n", "aimed").collect():
        counts[:, bucket] = n
    return counts[0], counts[1]


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``doc_id``, the text's ``digest`` and ``weight``, the log ratio of target to raw likelihood of a text.

    NULL and empty texts weigh 0. Buckets that a corpus lacks count as half an occurrence.
    """
    raw, good = (counts + 0.5 for counts in bucket_counts(docs, target))
    ratio = np.log(good / good.sum()) - np.log(raw / raw.sum())

    def make() -> Callable[[bytes], tuple]:
        return lambda text: (float(ratio[features(text).astype(np.int64)].sum()),)

    return map_texts(docs.select("doc_id", "text", text_digest()), ["doc_id", "digest"], make, "weight double")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.8, seed: int = 11) -> DataFrame:
    """``doc_id``, ``weight`` and ``kept`` of every document: ``share`` of the distinct texts are drawn without replacement.

    All copies of a text are kept or none. ``target`` is a table of ids, whose texts are the target corpus.
    The noise comes from a hash of the text, so a run can be repeated.
    """
    uniform = (F.pmod(F.xxhash64("digest", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = settled(weigh(docs, target).withColumn("key", F.col("weight") - F.log(-F.log(uniform))))
    texts = settled(rows.groupBy("digest").agg(F.max("key").alias("key")))
    ranked = surrogate_key(texts, [F.desc("key"), F.asc("digest")], "place")
    last = ranked.where(F.col("place") == round(share * texts.count())).first()
    kept = F.lit(False)
    if last:
        kept = (F.col("key") > last.key) | ((F.col("key") == last.key) & (F.col("digest") <= last.digest))
    return rows.select("doc_id", "weight", kept.alias("kept"))


def document_resampling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn towards all those labelled as good."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return resample(docs, table(spark, source_dir, "labels").where("quality = 1"))
