"""Toxicity scores from boosted trees over a few dense features.

The features are densities of a lexicon of abusive word stems, their nearness to
second-person pronouns, capitals, punctuation and disguised spellings. The lexicon
is learned with the trees: stems that many toxic and few clean training texts use.
Isotonic regression on rows that the trees did not see turns their margin into a
probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_documents, map_texts, settled, table

#: Pronouns that address the reader, in English, German, Spanish and French.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner euch euer ihr "
    "tú tu tus ti te usted ustedes vosotros toi ton ta tes vous votre vos".encode().split()
)
#: Words between a pronoun and a lexicon word that still count as near.
NEAR_WORDS = 5
#: Characters that stand for letters in disguised spellings.
DISGUISES = bytes.maketrans(b"013457@$!|", b"oieastasii")
#: Lengths in bytes at which words are cut to stems.
STEM_BYTES = (4, 5, 6, 8)
LEXICON_SIZE = 2000

FEATURES = [
    "lexicon_density", "lexicon_hits", "lexicon_weight", "near_second_person", "second_person",
    "capitals", "shouted_words", "exclamations", "punctuation", "disguised_words", "disguised_hits",
]

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_LOWER_WORDS = bytes(0x20 if b in _PUNCTUATION else b for b in bytes(range(256)).lower())
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + _CAPITALS.lower()
_SHOUTED = re.compile(rb"\b[A-Z]{3,}\b")
_DISGUISED = re.compile(rb"[A-Za-z]+[0-9@$!|*]+[A-Za-z]+")


def _stems(word: bytes) -> set[bytes]:
    return {word[:n] for n in STEM_BYTES if len(word) >= n}


def _stems_of(text: bytes) -> tuple:
    words = {w[: STEM_BYTES[-1]] for w in text.translate(_LOWER_WORDS).split()}
    return (list(set().union(*map(_stems, words))),)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> dict[bytes, float]:
    """Log odds of the stems that set toxic texts of ``labelled`` (``text``, ``label``) apart, at most ``size``.

    A stem qualifies when at least three toxic texts use it and its share among toxic texts is
    over e**2 times its share among clean ones.
    """
    used = map_texts(labelled, ["label"], lambda: _stems_of, "stems array<binary>")
    totals = dict(labelled.groupBy("label").count().collect())
    toxic = F.sum("label").cast("double")
    clean = F.count(F.lit(1)) - toxic
    odds = F.log((toxic + 0.5) / (totals.get(1, 0) + 1)) - F.log((clean + 0.5) / (totals.get(0, 0) + 1))
    found = (
        used.select("label", F.explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(toxic.alias("toxic"), odds.alias("odds"))
        .where("toxic >= 3 AND odds > 2")
        .orderBy(F.desc(F.col("toxic") * F.col("odds")), "stem")
        .limit(size)
    )
    return {bytes(r.stem): r.odds for r in found.collect()}


def _measure(lexicon: dict[bytes, float]) -> Callable[[bytes], tuple]:
    heads = {stem[: STEM_BYTES[0]] for stem in lexicon}
    first = STEM_BYTES[0]

    def weight(word: bytes) -> float:
        return max((lexicon.get(stem, 0.0) for stem in _stems(word)), default=0.0)

    def measure(text: bytes) -> tuple:
        words = text.translate(_LOWER_WORDS).split()
        n = max(1, len(words))
        hits = {i: x for i, w in enumerate(words) if w[:first] in heads and (x := weight(w))}
        addressed = [i for i, w in enumerate(words) if w in SECOND_PERSON]
        near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR_WORDS) : i + NEAR_WORDS + 1]) for i in hits)
        disguised = [w.lower().translate(DISGUISES) for w in _DISGUISED.findall(text)]
        letters = len(text) - len(text.translate(None, _LETTERS))
        capitals = len(text) - len(text.translate(None, _CAPITALS))
        marks = len(text) - len(text.translate(None, _PUNCTUATION))
        return ([
            len(hits) / n,
            math.log1p(len(hits)),
            max(hits.values(), default=0.0),
            near / n,
            len(addressed) / n,
            capitals / max(1, letters),
            len(_SHOUTED.findall(text)) / n,
            text.count(b"!") / n,
            marks / max(1, len(text)),
            len(disguised) / n,
            float(sum(weight(w) > 0 for w in disguised)),
        ],)

    return measure


@dataclass
class ToxicityModel:
    """Scores texts between 0 and 1. Without trees, every text gets ``base_rate``."""

    lexicon: dict[bytes, float] = field(default_factory=dict)
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None
    base_rate: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Each row of ``docs``, packed as ``row``, with its ``score``. NULL and empty texts are scored as empty."""
        if self.trees is None:
            return docs.select(F.struct("*").alias("row"), F.lit(self.base_rate).alias("score"))
        lexicon = self.lexicon
        measured = map_documents(docs, lambda: _measure(lexicon), "measures array<double>")
        return _calibrated(self.calibration, _margins(self.trees, measured)).select("row", "score")


def _vectors(measured: DataFrame) -> DataFrame:
    flat = measured.withColumns({name: F.col("measures")[i] for i, name in enumerate(FEATURES)})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(flat).drop(*FEATURES)


def _margins(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    return trees.transform(_vectors(measured)).withColumn("margin", vector_to_array("rawPrediction")[1])


def _calibrated(calibration: IsotonicRegressionModel, margins: DataFrame) -> DataFrame:
    return calibration.transform(margins).withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "score")))


def fit(labelled: DataFrame, rounds: int = 10, depth: int = 3) -> ToxicityModel:
    """Fit on the distinct texts of ``labelled`` (``text``, ``label`` 1 for toxic, 0 for clean; others are ignored).

    A text counts once, however many copies it has, with the label that most of them carry, or
    as toxic if they are even. Three quarters of the texts, by their hash, train the lexicon and
    the trees, the rest the calibration. If one of the classes is missing on either side, the
    model gives every text the share of toxic ones.
    """
    drawn = labelled.where("label IN (0, 1)").groupBy(F.coalesce("text", F.lit("")).alias("text"))
    drawn = drawn.agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    drawn = settled(drawn.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(4)) == 0))
    seen = {(r.held, r.label): r["count"] for r in drawn.groupBy("held", "label").count().collect()}
    if len(seen) < 4:
        toxic = sum(n for (_, label), n in seen.items() if label)
        return ToxicityModel(base_rate=toxic / max(1, sum(seen.values())))
    lexicon = learn_lexicon(drawn.where("NOT held"))
    measured = map_texts(drawn, ["label", "held"], lambda: _measure(lexicon), "measures array<double>")
    measured = settled(measured.coalesce(2))
    trees = GBTClassifier(labelCol="label", maxIter=rounds, maxDepth=depth, maxBins=64, stepSize=0.3, seed=7)
    trees = trees.fit(_vectors(measured.where("NOT held")))
    margins = _margins(trees, measured.where("held")).select(F.col("label").cast("double"), "margin")
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, trees, calibration)


def held_out(doc_id: str) -> Column:
    """Rows that no model may learn from: a fifth of all ids, by their checksum."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 20000) -> ToxicityModel:
    """Fit on the documents that ``labels`` marks in its column ``toxic``, without the held-out ids.

    At most ``max_rows`` labels are used, drawn by a hash of their ids, so they can go to every task.
    """
    marked = labels.where(~held_out("doc_id") & F.col("toxic").isin(0, 1))
    marked = marked.select("doc_id", F.col("toxic").alias("label")).orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    return fit(docs.select("doc_id", "text").join(F.broadcast(marked), "doc_id"))


def non_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return fit_on_labels(docs, labels).score(docs).where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model of the labelled ones that are not held out."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = fit_on_labels(docs, table(spark, source_dir, "labels")).score(docs)
    return scored.select(
        "row.doc_id",
        held_out("row.doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
