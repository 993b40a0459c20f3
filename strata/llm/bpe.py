"""Byte-pair encoding as a stream, and its inverse.

The encoder reads a text piece by piece and emits tokens once nothing that follows can
change them. A token never spans the change from other characters to white space, so
text up to such a place is final. Inside a longer run, merges reach only so far ahead;
that distance follows from the merge list. The decoder turns tokens into bytes and bytes
into text, holding back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.llm.text import map_documents, table

#: How the vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text, or tokens, handled at a time.
CHUNK = 1 << 16
#: Encoded words that a task remembers.
REMEMBERED = 200_000

# Python counts U+001C to U+001F as white space; the vocabulary's pattern doesn't.
_SPACE_AGAIN = re.compile(r"\s ")
_UNITS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
_PIECES = regex.compile(PATTERN)


def _byte_of_character() -> dict[str, int]:
    """The vocabulary file writes each byte as a character: printable ones as they are, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token's end that can still change it.

    A merge of (a, b) fails only if the end of b is taken by an earlier rule, whose own right
    side may be taken by a still earlier one, and so on. The longest such chain bounds how
    far ahead a merge can depend on the text.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        beyond = max((reach.get(right[i:], 0) for i in range(len(right))), default=0)
        reach[left] = max(reach.get(left, 0), len(right) + beyond)
    return max(reach.values(), default=0)


class Vocabulary:
    """A byte-level vocabulary read from a tokenizer file: token bytes, ranks, special tokens and lookahead."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        byte = _byte_of_character()
        as_bytes = lambda token: bytes(byte[c] for c in token)
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.ranks = {as_bytes(t): i for t, i in described["model"]["vocab"].items() if t not in self.special}
        merges = [tuple(map(as_bytes, m if isinstance(m, list) else m.split(" "))) for m in described["model"]["merges"]]
        ids = [self.ranks[a + b] for a, b in merges]
        if ids != sorted(ids):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        self.lookahead = lookahead(merges) + max(map(len, self.ranks))
        self.token = {i: t for t, i in self.ranks.items()} | {i: t.encode() for t, i in self.special.items()}


class Encoder(dict):
    """Encodes texts piece by piece. As a dict it remembers the tokens of words that follow a space."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.core = tiktoken.Encoding("merges", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
        self.specials = re.compile("|".join(map(re.escape, vocabulary.special)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        tokens = self._unit(" " + word)
        if len(word) < 64:
            self[word] = tokens
        return tokens

    def _unit(self, text: str) -> bytes:
        """Tokens of text that begins and ends where no token can cross."""
        if len(text) <= CHUNK:
            return np.array(self.core.encode_ordinary(text), np.int32).tobytes()
        return b"".join(x for piece in _PIECES.finditer(text) for x in self._run(piece[0].encode()))

    def _run(self, piece: bytes) -> Iterator[bytes]:
        """Tokens of one run of letters, digits, spaces or other characters, in windows."""
        ahead, start = self.vocabulary.lookahead, 0
        while start < len(piece):
            end = start + CHUNK + ahead
            tokens = self.core._encode_single_piece(piece[start:end])
            if end < len(piece):
                ends = np.cumsum([len(self.vocabulary.token[t]) for t in tokens])
                tokens = tokens[: int(np.searchsorted(ends, CHUNK, "right"))]
                start += int(ends[len(tokens) - 1])
            else:
                start = len(piece)
            yield np.array(tokens, np.int32).tobytes()

    def _plain(self, text: str) -> bytes:
        if text and not _SPACE_AGAIN.search(text):
            first, *words = text.split(" ")
            return self._unit(first) + b"".join(map(self.__getitem__, words))
        return b"".join(map(self._unit, _UNITS.findall(text)))

    def stream(self, chunks: Iterator[str]) -> Iterator[bytes]:
        """Tokens, as packed 32-bit integers, of a text that arrives in chunks."""
        held = ""
        for chunk in chunks:
            held += chunk
            cut = held.rfind(" ")
            while cut > 0 and held[cut - 1].isspace():
                cut -= 1
            if cut > 0:
                yield self._with_specials(held[:cut])
                held = held[cut:]
        yield self._with_specials(held)

    def _with_specials(self, text: str) -> bytes:
        out, at = [], 0
        for found in self.specials.finditer(text):
            out += self._plain(text[at : found.start()]), np.int32(self.vocabulary.special[found[0]]).tobytes()
            at = found.end()
        return b"".join([*out, self._plain(text[at:])]) if out else self._plain(text)

    def encode(self, text: str) -> np.ndarray:
        chunks = (text[i : i + CHUNK] for i in range(0, len(text), CHUNK))
        return np.frombuffer(b"".join(self.stream(chunks)), np.int32)


def decode(tokens: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of ``tokens``; ids that the vocabulary lacks are left out, broken characters replaced."""
    reader, known = codecs.getincrementaldecoder("utf-8")("replace"), vocabulary.token
    parts = [
        reader.decode(b"".join([known.get(t, b"") for t in tokens[i : i + CHUNK].tolist()]))
        for i in range(0, len(tokens), CHUNK)
    ]
    return "".join([*parts, reader.decode(b"", final=True)])


def vocabulary_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def with_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Each row of ``docs``, packed as ``row``, with its ``token_ids``. NULL and empty texts have none.

    ``tokenizer`` is the path of a tokenizer file, by default the byte-level one in ``TOKENIZER_DIR``;
    every executor needs it. The file's special tokens are recognised in texts.
    """

    def make():
        encoder = Encoder(Vocabulary(vocabulary_path(tokenizer)))
        return lambda text: (encoder.encode(text.decode()),)

    return map_documents(docs, make, "token_ids array<int>")


def with_decoded(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its column ``token_ids``. NULL ids decode to an empty text."""
    at = encoded.columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(vocabulary_path(tokenizer))
        for batch in batches:
            texts = [decode(t.values.to_numpy() if t.is_valid else np.empty(0, int), vocabulary) for t in batch.column(at)]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text that they decode to."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    coded = with_decoded(with_tokens(docs).select("row.doc_id", "token_ids"))
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
