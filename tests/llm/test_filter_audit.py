"""The walk over filter subsets against running every order of the filters on made-up texts."""

from __future__ import annotations

import random
import re
from itertools import permutations

from strata.llm import filter_audit


def _texts():
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    made = []
    for i in range(120):
        text = " ".join(rng.choice(words[: rng.choice([20, 400])]) for _ in range(rng.choice([5, 150, 199, 200, 260])))
        made.append(text + rng.choice(["", "", " #", " | x"]) + "É A" * rng.choice([0, 0, 40]))
    return made + [made[0]] * 9 + [made[7]] * 3 + ["", None, " \n", "\x1c A", "word"]


def _failed(rows):
    """The failed filters of each row, straight from their definitions."""
    found = []
    for i, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        earlier = i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "D": bool(re.search("[#$%&*|]", text))}
        fails |= {"C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": earlier}
        found.append({f for f, bad in fails.items() if bad})
    return found


def _expected(rows, labels):
    failed = _failed(rows)
    result, shares = {}, {}
    for part in {s or "" for _, _, s in rows}:
        mine = [(i, f) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[part, name] = shares.get((part, name), 0) + len(out)
                total = sum(name in f for _, f in mine)
                count = lambda column: sum(labels.get(i, (0, 0))[column] == 1 for i, _ in out)
                result[part, "".join(order), step] = [len(left), len(out), total - len(out), sum(f == {name} for _, f in mine), count(0), count(1)]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in result.items()}


def test_every_step_of_every_order(spark, scratch):
    rng = random.Random(2)
    rows = [(i, t, rng.choice(["a", "a", "b", "", None])) for i, t in enumerate(_texts())]
    rows += [(3, rows[3][1], "b"), (None, rows[0][1], "c")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 130, 2)}
    extra = [(*r, 1, 2) for r in rows]
    spark.createDataFrame(extra, "doc_id long, text string, source string, failed int, part int").write.parquet(f"{scratch}/documents.parquet")
    marked = [(i, *v) for i, v in labels.items()] + [(None, 1, 1), (2, *labels[2])]
    spark.createDataFrame(marked, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = filter_audit.document_filter_interactions(spark, scratch)
    assert found.columns == "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    got = found.collect()
    assert len(got) == 600 * 4
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _expected(rows, labels)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, part string, good boolean, toxic boolean")
    assert filter_audit.failures(none, ["part", "good", "toxic"]).count() == 0
    assert filter_audit.interactions(none.selectExpr("part", "0 AS failed", "good", "toxic")).count() == 0
