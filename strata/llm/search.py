"""Ranked search of a query set over all documents, with joint maxima of term pairs as bounds.

A document's score is the sum of what each query term adds to it. Terms that add little can't lift
a document into the best by themselves, so documents that hold only such terms needn't be scored.
How much they add at most is usually taken as the sum of each term's own maximum. Here the index
also holds, for pairs of terms, the most that both add to any one document: two terms seldom peak
in the same document, so the bound is lower and more documents are passed over. Results are those
of scoring every document.

Documents are split into shards of bounded size. Each shard is indexed and searched by one task,
which returns its best documents per query; the best of all shards are the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.text import map_texts, settled, table

#: Documents indexed together by one task, and bytes of query text that one pass over the documents answers.
SHARD_DOCS = 20_000
BLOCK_BYTES = 8 << 20

_TOKEN = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_PLAIN = bytes(c if c in _TOKEN else 0x20 for c in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_PLAIN).split()


def query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """The queries as (id, terms), in lists of bounded size."""
    block, size = [], 0
    for item, text in queries.select("item_id", "text").toLocalIterator():
        terms = sorted(set(terms_of((text or "").encode())))
        if terms:
            block.append((item, terms))
            size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and numbers (``terms``) and occurrences (``times``) of the vocabulary's terms."""
    known = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})

    def make():
        number = known.value

        def count(text: bytes) -> tuple:
            terms = terms_of(text)
            found = Counter(map(number.get, terms))
            found.pop(None, None)
            return len(terms), list(found), list(found.values())

        return count

    return map_texts(docs, ["doc_id"], make, "length long, terms array<int>, times array<int>")


def _document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = np.zeros(size, np.int64)
    for term, n in counted.select("terms").mapInArrow(add, "term long, n long").groupBy("term").sum("n").collect():
        found[term] = n
    return found


class Shard:
    """Documents with, for each term, those that hold it and what it adds to their scores (its impacts)."""

    def __init__(self, counted: pa.Table, weights: np.ndarray, documents: int, total_length: int):
        self.docs = counted = counted.sort_by([("doc_id", "ascending")]).combine_chunks()
        terms, times = (counted[c].combine_chunks() for c in ("terms", "times"))
        held = np.diff(terms.offsets.to_numpy())
        doc = np.repeat(np.arange(len(held)), held)
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        length = counted["length"].to_numpy()
        norm = 50 + 50 * length * documents // max(total_length, 1)
        impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[doc]))
        order = np.argsort(term, kind="stable")
        ends = np.cumsum(np.bincount(term, minlength=len(weights)))[:-1]
        self.held = np.split(doc[order], ends)
        self.impacts = np.split(impact[order], ends)
        self.most = np.array([i.max() if i.size else 0 for i in self.impacts])
        self.pairs: dict[tuple[int, int], int] = {}
        self.scratch = np.zeros(len(held), np.int64)

    def by_bound(self, terms: list[int]) -> list[int]:
        """The terms that occur here, those that can add most first; all queries order them alike."""
        return sorted((t for t in terms if self.most[t]), key=lambda t: (-self.most[t], t))

    def add_pairs(self, queries: list[list[int]]) -> None:
        """Joint maxima of the term pairs that bound these queries: the most that a pair adds to one document."""
        wanted = {(a, b) for q in queries if (terms := self.by_bound(q)) for a, b in zip(terms[-2::-2], terms[::-2])}
        for a, b in sorted(wanted - self.pairs.keys()):
            self.scratch[self.held[a]] = self.impacts[a]
            joint = (self.scratch[self.held[b]] + self.impacts[b]).max()
            self.scratch[self.held[a]] = 0
            self.pairs[a, b] = max(int(joint), int(self.most[a]))

    def bounds(self, terms: list[int]) -> list[int]:
        """At each place, the most that the terms from there on add to one document."""
        left = [0] * (len(terms) + 1)
        for i in range(len(terms) - 1, -1, -1):
            left[i] = int(self.most[terms[i]]) + left[i + 1]
            if i + 1 < len(terms) and (pair := self.pairs.get((terms[i], terms[i + 1]))) is not None:
                left[i] = min(left[i], pair + left[i + 2])
        return left

    def search(self, terms: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``least`` or more, ties by place, and their scores."""
        terms = self.by_bound(terms)
        left = self.bounds(terms)
        scores = np.zeros(len(self.scratch), np.int64)
        least, at = max(least, 1), 0
        while at < len(terms) and left[at] >= least:  # a document without the terms so far can still get in
            scores[self.held[terms[at]]] += self.impacts[terms[at]]
            at += 1
            if at % 4 == 0 or at == len(terms) or left[at] < 2 * least:
                least = max(least, _kth(scores, k))
        found = np.flatnonzero(scores)
        for i in range(at, len(terms)):
            found = found[scores[found] + left[i] >= least]
            self.scratch[self.held[terms[i]]] = self.impacts[terms[i]]
            scores[found] += self.scratch[found]
            self.scratch[self.held[terms[i]]] = 0
            least = max(least, _kth(scores[found], k))
        found = found[scores[found] >= least]
        best = np.lexsort((found, -scores[found]))[:k]
        return found[best], scores[found][best]


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if scores.size >= k else 0


def _search_shards(counted: DataFrame, block: list[tuple], numbers: dict, weights: np.ndarray, totals: tuple, k: int) -> DataFrame:
    """The best documents of every shard for each query of the block."""
    known = counted.sparkSession.sparkContext.broadcast(([[numbers[t] for t in terms] for _, terms in block], weights))
    size = SHARD_DOCS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = known.value
        reached = [np.zeros(0, np.int64)] * len(queries)

        def found(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard = Shard(pa.Table.from_batches(batches), weights, *totals)
            shard.add_pairs(queries)
            for i, terms in enumerate(queries):
                least = int(reached[i][0]) if reached[i].size == k else 0
                places, scores = shard.search(terms, k, least)
                reached[i] = np.sort(np.concatenate([reached[i], scores]))[-k:]
                ids = shard.docs["doc_id"].combine_chunks().take(pa.array(places))
                query = pa.array(np.full(len(places), i))
                yield pa.RecordBatch.from_arrays([query, ids, pa.array(scores)], names=["query", "doc_id", "score"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= size:
                yield from found(held)
                held, rows = [], 0
        if rows:
            yield from found(held)

    kind = counted.schema["doc_id"].dataType.simpleString()
    return counted.mapInArrow(run, f"query long, doc_id {kind}, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Scores above 0 count, equal ones by ascending ``doc_id``, NULL first. Rows of ``queries`` that
    share an id are ranked each by itself. Rows without a term, NULL texts included, neither find nor are found.
    """
    spark = docs.sparkSession
    result = None
    for block in query_blocks(queries):
        vocabulary = sorted({t for _, terms in block for t in terms})
        counted = settled(term_counts(docs, vocabulary).where("length > 0"))
        documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        holding = _document_frequencies(counted, len(vocabulary)).tolist()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding])
        numbers = {t: i for i, t in enumerate(vocabulary)}
        shards = counted.coalesce(max(1, math.ceil(documents / SHARD_DOCS)))
        found = _search_shards(shards, block, numbers, weights, (documents, length), k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        items = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        ranked = ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")
        result = ranked if result is None else result.unionByName(ranked)
    if result is None:
        result = docs.limit(0).select(F.lit(None).cast(queries.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return result


def benchmark_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), k=50)
