"""Credentials in documents, told apart by how widely each one is copied.

Candidates are found by pattern, with their places in the text. Each candidate's digest is
then counted over the whole corpus: one that many owners share is an example from some
manual, one that a single owner has and that looks random is likely in use. Everything
runs in SQL functions, and secrets are compared and stored only as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import settled, table

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: Kind, pattern and least length of the secret itself, in the order in which spans at one place are listed.
KINDS = [
    ("assign", _ASSIGNED + r"[A-Za-z0-9+/_.=-]+", 6),
    ("access", r"AKIA[A-Z0-9]+", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
    # Formats that name their issuer: code hosts, chat services, signed web tokens.
    ("issued", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}", 16),
]
BASE_KINDS = ("assign", "access", "hex")
_SPANS = "array<struct<start:int,kind:int,end:int,digest:string,random:boolean>>"


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _placed(text: Column, found: Column, kind: int) -> Column:
    """The matches ``found`` of one kind with their places, in code points.

    Splitting the text by the same pattern gives the stretches between the matches, whose
    lengths add up to the places.
    """
    _, pattern, least = KINDS[kind]
    gaps = F.split(text, pattern, -1)
    pieces = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        secret = F.regexp_replace(piece["match"], "^" + _ASSIGNED, "") if kind == 0 else piece["match"]
        span = F.struct(
            start.alias("start"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.sha2(secret, 256).alias("digest"),
            (F.size(F.array_distinct(F.split(secret, ""))) >= 6).alias("random"),
        )
        new = F.when(F.length(secret) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], new).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    placed = F.aggregate(pieces, start, step, lambda state: state["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(F.array().cast(_SPANS))


def candidates(docs: DataFrame) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with its candidate ``spans`` in order. NULL texts count as empty."""
    text = F.coalesce("row.text", F.lit(""))
    found = docs.select(F.struct("*").alias("row"))
    found = found.select("row", *(_matches(text, pattern).alias(kind) for kind, pattern, _ in KINDS))
    spans = F.array_sort(F.concat(*(_placed(text, F.col(kind), i) for i, (kind, _, _) in enumerate(KINDS))))
    some = F.greatest(*(F.size(kind) for kind, _, _ in KINDS)) > 0
    return found.select("row", F.when(some, spans).otherwise(F.array().cast(_SPANS)).alias("spans"))


def ownership(found: DataFrame, owner: str, repository: str) -> DataFrame:
    """In how many ``owners`` and ``repositories`` each candidate's digest occurs."""
    each = found.select(owner, repository, F.explode("spans.digest").alias("digest"))
    return each.groupBy("digest").agg(
        F.count_distinct(owner).alias("owners"), F.count_distinct(repository).alias("repositories")
    )


def find_secrets(
    docs: DataFrame, owner: str = "source", repository: str = "doc_id", example_owners: int = 3, example_copies: int = 20
) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with its ``spans`` and the digests ``live`` among them.

    A candidate is live when it looks random, fewer than ``example_owners`` owners have it and it
    is in fewer than ``example_copies`` repositories. NULL owners and repositories count as none.
    """
    found = candidates(docs)
    some = found.where(F.size("spans") > 0)
    origin = F.col("row")[owner].alias("owner"), F.col("row")[repository].alias("repository")
    listed = settled(some.select(*origin, F.md5("row.text").alias("text_key"), "spans"))
    copied = ownership(listed, "owner", "repository")
    each = listed.select("text_key", F.explode("spans").alias("span")).where("span.random")
    each = each.select("text_key", F.col("span.digest").alias("digest")).distinct()
    owned = (F.col("owners") < example_owners) & (F.col("repositories") < example_copies)
    live = each.join(copied.where(owned), "digest")
    live = live.groupBy("text_key").agg(F.collect_set("digest").alias("live"))
    keyed = found.withColumn("key", F.md5(F.coalesce("row.text", F.lit(""))))
    joined = keyed.join(live, keyed["key"] == live["text_key"], "left")
    return joined.select("row", "spans", F.coalesce("live", F.array().cast("array<string>")).alias("live"))


def _redacted(text: Column, spans: Column, live: Column) -> Column:
    """``text`` with each span replaced by a mark; spans that overlap become one."""

    def step(state: Column, span: Column) -> Column:
        mark = F.when(F.array_contains(live, span["digest"]), "[SECRET]").otherwise("[EXAMPLE SECRET]")
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        parts = F.when(span["start"] >= state["at"], F.array(before, mark)).otherwise(F.array().cast("array<string>"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], parts).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def redact(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced, and ``n_chars``, if there, counted anew."""
    text = _redacted(F.col("row.text"), F.col("spans"), F.col("live"))
    clean = find_secrets(docs, **options).select(F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        clean = clean.select(F.col("row").withField("n_chars", F.length("row.text").cast(kind)).alias("row"))
    return clean.select("row.*")


def _listing(kinds: int) -> Column:
    names = F.array(*(F.lit(k) for k, _, _ in KINDS))
    kept = F.filter("spans", lambda s: s["kind"] < kinds)
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, places, and how many look live."""
    docs = table(spark, source_dir, "documents").select("doc_id", "source", "text")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return find_secrets(docs).select(
        "row.doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
        F.sha2(_listing(len(BASE_KINDS)), 256).alias("base_sha256"),
        _listing(len(KINDS)).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )
