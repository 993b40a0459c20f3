"""The chain of corpus stages on small tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from strata.llm import bpe

WORDS = "the of and river stone über größe 漢字 data light green seven window paper cloud 12 x-ray".split()
# The last columns clash with names that the stages use themselves.
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, row string, _head long"
LABELS = "doc_id long, quality int, toxic int"
BENCHMARK = "item_id long, text string"


def _sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _tables(spark, folder, documents, labels, benchmark):
    rows = [(i, t, None, f"s{(i or 0) % 5}", None, "x", None, 7) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, BENCHMARK).write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_effect(spark, scratch):
    # Insults and the credential are made up for the test.
    rng = random.Random(8)
    insults = ["nitwit", "dunderhead", "blockhead"]
    toxic = {i for i in range(400) if i % 4 == 0}
    texts = {i: _sentence(rng, 40) + (f" you {rng.choice(insults)}, {rng.choice(insults)}!" if i in toxic else ".") for i in range(400)}
    passage = _sentence(rng, 12)
    texts |= {400: texts[1], 401: f"{_sentence(rng, 30)} {passage} {_sentence(rng, 5)}"}
    texts |= {402: f'{_sentence(rng, 30)} password = "AKIA{"Q7ZX" * 4}"', 403: None, 404: "", 405: " \n", 406: _sentence(rng, 20000)}
    rows = [*texts.items(), (2, texts[2]), (None, _sentence(rng, 40)), (None, None)]
    labels = [(i, 1, int(i in toxic)) for i in range(400)] + [(None, 1, 1), (5, None, None)]
    _tables(spark, scratch, rows, labels, [(1, passage), (2, None), (None, "")])

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "lang", "source", "token_ids"]
    got = found.collect()
    ids = sorted(r.doc_id for r in got if r.doc_id is not None)
    assert ids == sorted(set(texts) - toxic - {400, 401, 404, 405})
    assert sum(r.doc_id is None for r in got) == 2
    vocabulary = bpe.Vocabulary(bpe.vocabulary_path(None))
    read = {r.doc_id: bpe.decode(np.array(r.token_ids, int), vocabulary) for r in got}
    assert "[SECRET]" in read[402] and "AKIA" not in read[402]
    assert read[1] == texts[1] and read[403] == "" and read[406] == texts[406]


def test_empty_tables(spark, scratch):
    _tables(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_documents_without_labels_or_benchmark(spark, scratch):
    _tables(spark, scratch, [(1, "one small text"), (2, None)], [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()} == {1, 2}
