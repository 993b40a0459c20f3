"""Document quality from how well a public vocabulary covers the text.

Ordinary text costs about the same number of tokens a character in each language. Text in
the wrong encoding, random strings and lists of codes fall into many short or single-byte
tokens; repetitive filler uses few different ones. Each language's documents give the band
that a document must lie in; plain rules on length and repetition come first.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import map_texts, settled, table, text_digest

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
MEASURES = ["chars_per_token", "byte_share", "entropy"]
#: Words that a task remembers with their tokens.
REMEMBERED = 200_000


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    code = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    _, pairs = np.unique(code[:-1] * len(numbers) + code[1:], return_inverse=True)
    _, window, times = np.unique(pairs[:-1] * len(numbers) + code[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : len(words) - 2 + i] |= again
    return int(inside.sum())


class _Tokens(dict):
    """Remembers the packed token ids of words."""

    def __init__(self, model: str):
        super().__init__()
        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        ids = range(self.processor.get_piece_size())
        self.is_byte = np.array([self.processor.is_byte(i) for i in ids])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = np.array(self.processor.encode(word.decode("utf-8", "replace"), num_threads=1), np.uint16).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


def _measure(model: str) -> Callable[[bytes], tuple]:
    tokens = _Tokens(model)

    def measure(text: bytes) -> tuple:
        words = text.split()
        chars = len(text.translate(None, _SPACES).decode())
        lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
        ids = np.frombuffer(b"".join(map(tokens.__getitem__, words)), np.uint16)
        counts = np.unique(ids, return_counts=True)[1] / max(1, ids.size)
        spread = -float(counts @ np.log2(counts)) if ids.size else 0.0
        return (
            len(words),
            chars,
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words),
            chars / max(1, ids.size),
            float(tokens.is_byte[ids].mean()) if ids.size else 0.0,
            spread / max(1.0, float(np.log2(max(1, ids.size)))),
        )

    return measure


def measured(docs: DataFrame, model: str | None = None, lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``lang``, the text's ``digest`` and the counts and token measures of every text. NULL texts count as empty.

    ``model`` is the path of a vocabulary with byte fallback, by default the one in ``TOKENIZER_DIR``.
    ``entropy`` is that of the text's tokens, as a share of the most that so many tokens can have.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    columns += ", ".join(f"{m} double" for m in MEASURES)
    plain = docs.select("doc_id", F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), "text", text_digest())
    return map_texts(plain, ["doc_id", "lang", "digest"], lambda: _measure(path), columns)


def base_failed() -> Column:
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _band_quartiles(texts: DataFrame, least_documents: int) -> DataFrame:
    """Quartiles of each measure (``<measure>_q``) for every ``lang`` and ``band`` of ``texts``.

    They are those of the first group with ``least_documents`` texts: the band, the band with its
    neighbours, the language, and last all texts, however few.
    """
    lang, band, every = F.col("lang"), F.col("band"), F.lit(-1)

    def group(level: int, of: Column, length: Column) -> Column:
        return F.struct(F.lit(level).alias("level"), of.alias("of"), length.alias("length"))

    wider = [group(0, lang, band), group(1, lang, band), group(2, lang, every), group(3, F.lit(""), every)]
    beside = [group(1, lang, band - 1), group(1, lang, band + 1)]
    quartiles = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    groups = settled(
        texts.select(F.explode(F.array(*wider, *beside)).alias("group"), *MEASURES).groupBy("group").agg(
            F.count(F.lit(1)).alias("texts"), *(F.percentile_approx(m, quartiles, 10000).alias(f"{m}_q") for m in MEASURES)
        )
    )
    bands = groups.where("group.level = 0").select(F.col("group.of").alias("lang"), F.col("group.length").alias("band"))
    fitting = bands.select("lang", "band", F.explode(F.array(*wider)).alias("group")).join(groups, "group")
    fitting = fitting.where((F.col("texts") >= least_documents) | (F.col("group.level") == 3))
    first = F.min_by(F.struct(*(f"{m}_q" for m in MEASURES)), F.col("group.level")).alias("first")
    return fitting.groupBy("lang", "band").agg(first).select("lang", "band", "first.*")


def judged(docs: DataFrame, width: float = 3.0, least_documents: int = 20, **options) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    A document is kept if it passes the plain rules and each token measure lies within ``width``
    quartile distances of the median of its band: the distinct texts of its language and of about
    its length (a power of two of words) that pass the plain rules. Documents without a language
    are compared with each other. A band of fewer than ``least_documents`` texts takes the limits
    of neighbouring lengths, of its language or of all texts, the first that has enough.
    """
    rows = measured(docs, **options).withColumn("base_failed", base_failed())
    rows = settled(rows.withColumn("band", F.length(F.bin("n_words"))))
    texts = rows.where("NOT base_failed").select("lang", "band", "digest", *MEASURES).dropDuplicates(["lang", "band", "digest"])
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col(f"{m}_q")[i] for i in range(3))
        inside &= F.abs(F.col(m) - middle) <= F.greatest(width * (high - low), F.lit(0.02))
    bands = _band_quartiles(texts, least_documents)
    kept = ~F.col("base_failed") & inside
    return rows.join(bands, ["lang", "band"], "left").withColumn("kept", kept).select(*rows.columns, "kept")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(table(spark, source_dir, "documents")).select("doc_id", *counts, "base_failed", "kept", *MEASURES)
