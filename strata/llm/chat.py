"""Chat transcripts as training text, with typed content parts and a loss mask.

A turn holds parts: text, images, audio and documents. Flattening visits them in order,
keeps text, puts a placeholder where an attachment stands, and lists the attachments with
the number of tokens that they take once expanded. Texts can't break out of the template:
whatever looks like a control string gets a backslash, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = "array<struct<kind:string,text:string,ref:string,units:int>>"
#: Tokens for each unit of an attachment: an image tile, a second of audio, a page of a document.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and of common other templates, after their first character.
_CONTROL = r"(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>)"


def escaped(text: Column) -> Column:
    """``text`` with a backslash inside everything that looks like a control string, escaped ones included."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _flattened(parts: Column) -> Column:
    """The parts as one text. Neighbouring texts are joined before they are escaped, so that none completes another's mark."""

    def visit(state: Column, part: Column) -> Column:
        mark = F.concat(F.lit("<|"), part["kind"], F.lit("|>"))
        attached = F.struct(F.concat(state["done"], escaped(state["said"]), mark).alias("done"), F.lit("").alias("said"))
        said = F.concat(state["said"], F.coalesce(part["text"], F.lit("")))
        return F.when(part["kind"].isin(*UNIT_TOKENS), attached).otherwise(F.struct(state["done"].alias("done"), said.alias("said")))

    start = F.struct(F.lit("").alias("done"), F.lit("").alias("said"))
    return F.aggregate(parts, start, visit, lambda state: F.concat(state["done"], escaped(state["said"])))


def _attachments(parts: Column) -> Column:
    cost = F.create_map(*(F.lit(x) for pair in UNIT_TOKENS.items() for x in pair))
    kept = F.filter(parts, lambda p: p["kind"].isin(*UNIT_TOKENS))
    return F.transform(
        kept,
        lambda p: F.struct(
            p["kind"].alias("kind"),
            p["ref"].alias("ref"),
            (F.coalesce(p["units"], F.lit(1)) * cost[p["kind"]]).alias("tokens"),
        ),
    )


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``formatted``, the ``loss_spans`` in it (characters, end exclusive) that a model learns
    from, one per turn of ``learned_role``, and the ``attachments`` in order with their expanded
    ``attachment_tokens``. Turns are ordered by number, those without one first, and then by role
    and text; repeated rows stay. NULL roles, texts and part lists count as empty, and parts of
    unknown kinds as text. Rows with a NULL ``conv_id`` form one conversation.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _flattened(parts).alias("text"),
        _attachments(parts).alias("attachments"),
    )
    whole = turns.select("conv_id", turn.alias("said")).groupBy("conv_id")
    whole = whole.agg(F.array_sort(F.collect_list("said")).alias("said"))

    def place(state: Column, said: Column) -> Column:
        before = F.concat(F.lit(_TURN), escaped(said["role"]), F.lit(_TEXT))
        start = state["at"] + F.length(before)
        end = start + F.length(said["text"])
        span = F.struct(start.alias("start"), end.alias("end"))
        learned = F.when(said["role"] == learned_role, F.array(span)).otherwise(F.array().cast(spans))
        return F.struct((end + len(_END)).alias("at"), F.concat(state["spans"], learned).alias("spans"))

    spans = "array<struct<start:int,end:int>>"
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    rendered = F.transform(
        "said", lambda s: F.concat(F.lit(_TURN), escaped(s["role"]), F.lit(_TEXT), s["text"], F.lit(_END))
    )
    attachments = F.flatten("said.attachments")
    return whole.select(
        "conv_id",
        F.array_join(rendered, "").alias("formatted"),
        F.aggregate("said", nothing, place, lambda state: state["spans"]).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, with attachments as placeholders."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)
    return F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda piece: F.struct(
            unescaped(F.substring_index(piece, _TEXT, 1)).alias("role"),
            unescaped(F.substring_index(F.substring_index(piece, _TEXT, -1), _END, 1)).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    cut = F.transform(spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))
    return F.array_join(cut, "")


def text_turns(messages: DataFrame) -> DataFrame:
    """Plain messages (``conv_id``, ``turn``, ``role``, ``text``) as turns of one text part each."""
    part = F.array(F.struct(F.lit("text"), F.col("text"), F.lit(None), F.lit(None))).cast(PARTS)
    return messages.select("conv_id", "turn", "role", part.alias("parts"))


def formatting_digests(messages: DataFrame) -> DataFrame:
    """Every conversation formatted, and digests of what can be read back from the result."""
    done = format_conversations(text_turns(messages))
    read = done.select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"),
        "attachment_tokens",
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
