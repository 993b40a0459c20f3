"""How quality filters interact: what each removes in every order, and what others would remove anyway.

Each text fails some of the filters. Texts of one part of the corpus that fail the same ones
form a cell, so any number of texts comes down to 32 cells for five filters. A walk through all
subsets of the filters in Gray-code order switches one filter at a time: it keeps, for every
cell, how many active filters the cell fails, and what survives in all. The survivors of the
32 subsets give every step of every order as a difference of two of them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts, settled, table

#: Filters of :func:`text_failures` in the order of their bits; E marks a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(0x41, 0x5B))
_CONTINUED = bytes(range(0x80, 0xC0))
_MARKS = re.compile(rb"[#$%&*|]")


def text_failures(text: bytes) -> tuple[int, bytes]:
    """The filters A to D that a text fails, as bits, and the text's SHA-256 digest."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUED))
    failed = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * capitals > 2 * characters,
        _MARKS.search(text) is not None,
    )
    return sum(1 << bit for bit, fails in enumerate(failed) if fails), sha256(text).digest()


def failures(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``failed``, the failed filters as bits, of every row.

    A NULL text counts as empty. A text fails E if a row with a smaller id has the same text;
    rows with a NULL id never do, and rows that repeat an id don't count as copies of each other.
    """
    rows = settled(map_texts(docs, ["doc_id", *keep], lambda: text_failures, "_failed int, _digest binary"))
    first = rows.groupBy("_digest").agg(F.min("doc_id").alias("_first"))
    # The id is part of the join's key, so that the rows of a much copied text are spread.
    met = (rows["_digest"] == first["_digest"]) & (rows["doc_id"] == first["_first"])
    copied = F.col("_first").isNull() & F.col("doc_id").isNotNull()
    failed = F.col("_failed") + F.when(copied, COPY).otherwise(0)
    return rows.join(first, met, "left").select("doc_id", *keep, failed.alias("failed"))


def surviving(cells: np.ndarray) -> np.ndarray:
    """What survives each subset of the filters: row ``s`` for the filters in the bits of ``s``.

    Row ``c`` of ``cells`` holds the sums of all texts that fail exactly the filters in the bits of ``c``.
    """
    marks = np.arange(len(cells))
    failing = np.zeros(len(cells), int)
    alive, active = cells.sum(axis=0), 0
    states = np.empty_like(cells)
    states[0] = alive
    for step in range(1, len(cells)):
        switched = step & -step
        active ^= switched
        hit = marks & switched > 0
        if active & switched:
            alive = alive - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            alive = alive + cells[hit & (failing == 0)].sum(axis=0)
        states[active] = alive
    return states


def order_steps(states: np.ndarray, filters: str) -> list[tuple]:
    """Every step of every order of the filters, from the survivors (texts, good ones, toxic ones) of all subsets.

    Each is: order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley.
    """
    full = len(states) - 1
    steps, shares = [], dict.fromkeys(filters, 0)
    for order in permutations(filters):
        active = 0
        for step, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            removed, good, toxic = (states[active] - states[active | bit]).tolist()
            shares[name] += removed
            failing = int(states[0, 0] - states[bit, 0])
            alone = int(states[full ^ bit, 0] - states[full, 0])
            active |= bit
            steps.append(("".join(order), step, int(states[active, 0]), removed, failing - removed, alone, good, toxic))
    return [(*s, shares[s[0][s[1] - 1]]) for s in steps]


def interactions(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The steps of all orders for every ``part``, from rows with ``part``, ``failed``, ``good`` and ``toxic``.

    Tasks add up their rows first, so a part of any size reaches its walk as one row per cell.
    """
    cells = rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    names = "kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    part = rows.schema["part"].dataType.simpleString()

    def walk(group: pa.Table) -> pa.Table:
        sums = np.zeros((1 << len(filters), 3), np.int64)
        sums[group["failed"].to_numpy()] = np.column_stack([group[c].to_numpy() for c in ("n", "good", "toxic")])
        steps = list(zip(*order_steps(surviving(sums), filters)))
        types = [pa.string(), pa.int32(), *[pa.int64()] * len(names)]
        parts = pa.array([group["part"][0].as_py()] * len(steps[0]), group["part"].type)
        found = [pa.array(values, kind) for values, kind in zip(steps, types, strict=True)]
        return pa.Table.from_arrays([parts, *found], names=["part", "filter_order", "step", *names])

    result = f"part {part}, filter_order string, step int, {', '.join(f'{n} long' for n in names)}"
    return cells.groupBy("part").applyInArrow(walk, result)


def document_filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders of the five filters per source, with the labelled good and toxic documents that each step removes."""
    docs = table(spark, source_dir, "documents")
    rows = failures(docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("part")), ["part"])
    labels = table(spark, source_dir, "labels").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic")
    )
    return interactions(rows.join(labels, "doc_id", "left"))
