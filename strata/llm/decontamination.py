"""Benchmark passages in documents, found by a prefix-filtered join on word shingles.

Every benchmark item is cut into windows of consecutive words. A document contains a
window only if it contains all the window's shingles, so one of them is enough to join
on: the rarest, counted over all documents. A match gives the one place where the
window can lie; after checking that it fits there, its words are compared exactly.

The windows, not the documents, are sent to every task, in blocks of bounded size. A
larger benchmark takes more passes over the documents, not more memory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_documents, map_texts, settled, table

SHINGLE_WORDS = 3
#: Windows sent to every task at once, in bytes of text.
BLOCK_BYTES = 16 << 20

_LETTERS_AND_DIGITS = b"0123456789abcdefghijklmnopqrstuvwxyz"
_WORD_BYTES = bytes(b if b >= 0x80 or b in _LETTERS_AND_DIGITS else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    """Words of ASCII letters, digits and any non-ASCII characters, with A-Z in lower case."""
    return text.lower().translate(_WORD_BYTES).split()


def _shingles(words: list[bytes], size: int):
    return zip(*(words[k:] for k in range(size)))


def _cut(window_words: int) -> Callable[[bytes], tuple]:
    """A text's windows; a text with fewer words, but not none, is one window."""

    def windows(text: bytes) -> tuple:
        words = words_of(text)
        starts = range(max(1, len(words) - window_words + 1)) if words else ()
        return (sorted({b" ".join(words[i : i + window_words]) for i in starts}),)

    return windows


def _window_shingles(window: bytes) -> tuple:
    words = words_of(window)
    return ([b" ".join(s) for s in _shingles(words, min(SHINGLE_WORDS, len(words)))],)


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every distinct window with the ids of its items as text (NULL ids as ``null``) and its shingles."""
    cut = map_texts(benchmark, ["item_id"], lambda: _cut(window_words), "windows array<binary>")
    item = F.coalesce(F.col("item_id").cast("string"), F.lit("null"))
    windows = cut.select(item.alias("item"), F.explode("windows").alias("window"))
    windows = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    return map_texts(windows, ["window", "items"], lambda: _window_shingles, "shingles array<binary>", "window")


def _shingles_present(wanted) -> Callable[[bytes], tuple]:
    sizes = sorted({s.count(b" ") + 1 for s in wanted.value})
    known = {tuple(s.split(b" ")) for s in wanted.value}

    def present(text: bytes) -> tuple:
        words = words_of(text)
        return ([b" ".join(s) for size in sizes for s in known.intersection(_shingles(words, size))],)

    return present


def with_rarest_shingle(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with ``prefix``, the shingle of each that the fewest of all documents contain."""
    each = windows.select("window", "items", F.posexplode("shingles").alias("offset", "shingle"))
    wanted = docs.sparkSession.sparkContext.broadcast([r[0] for r in each.select("shingle").distinct().collect()])
    found = map_texts(docs, [], lambda: _shingles_present(wanted), "found array<binary>")
    counts = found.select(F.explode("found").alias("shingle")).groupBy("shingle").count()
    rank = F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset")
    return (
        each.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(F.first("items").alias("items"), F.min_by(F.struct("shingle", "offset"), rank).alias("prefix"))
    )


def _find(index) -> Callable[[bytes], tuple]:
    """The search of one text for the broadcast windows: its words, those hit, and the items found."""
    by_prefix = defaultdict(list)
    for window, items, (shingle, offset) in index.value:
        by_prefix[tuple(shingle.split(b" "))].append((offset, window.split(b" "), items))
    sizes = sorted({len(s) for s in by_prefix})

    def find(text: bytes) -> tuple:
        words = words_of(text)
        hit, found = set(), set()
        for size in sizes:
            for at in [i for i, s in enumerate(_shingles(words, size)) if s in by_prefix]:
                for offset, window, items in by_prefix[tuple(words[at : at + size])]:
                    start, end = at - offset, at - offset + len(window)
                    if start >= 0 and end <= len(words) and words[start:end] == window:
                        hit.update(range(start, end))
                        found.update(items)
        return len(words), sorted(hit), sorted(found)

    return find


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with the benchmark windows that its text contains.

    Adds ``n_words``, ``hit_words`` (positions of the words inside any occurrence of a window) and
    ``items`` (ids, as text, of the items they belong to). NULL and empty texts have no words;
    items without words have no window; repeated items and documents count like single ones.
    """
    windows = settled(benchmark_windows(benchmark, window_words))
    size = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", ",")))).first()[0]
    blocks = max(1, math.ceil((size or 0) / BLOCK_BYTES))
    marked = None
    for block in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        rows = [tuple(r) for r in with_rarest_shingle(docs, part).collect()]
        index = docs.sparkSession.sparkContext.broadcast(rows)
        source = docs if marked is None else marked.select("row.*", F.struct("hit_words", "items").alias("_before"))
        marked = map_documents(source, lambda index=index: _find(index), "n_words long, hit_words array<int>, items array<string>")
        if block:
            merged = [F.array_union(c, F.col("row._before")[c]).alias(c) for c in ("hit_words", "items")]
            marked = marked.select(F.col("row").dropFields("_before").alias("row"), "n_words", *merged)
    return marked


def clean_documents(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The rows of ``docs`` that contain no window of any benchmark item."""
    return contamination(docs, benchmark, window_words).where(F.size("hit_words") == 0).select("row.*")


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words lie in ten-word benchmark passages, and in which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = contamination(docs, table(spark, source_dir, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
