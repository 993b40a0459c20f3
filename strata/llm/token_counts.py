"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments where no token can cross, and a segment tree holds the
characters and tokens of each segment and their sums. An edit changes the segments that it
touches, and their neighbours only where the cut between them no longer holds. Those are
encoded again, and the sums above them corrected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strata.llm.bpe import Encoder, Vocabulary, vocabulary_path

#: Least characters of a segment.
SEGMENT = 512
EDITS = "array<struct<at:int,removed:int,added:string>>"

# A change to white space, where tokens always end. U+001C to U+001F aren't white space to the vocabulary.
_CUT = re.compile(r"[\S\x1c-\x1f](?=[^\S\x1c-\x1f])")


def _segments(text: str) -> list[str]:
    found, at = [], 0
    while at < len(text):
        cut = _CUT.search(text, at + SEGMENT)
        end = cut.end() if cut else len(text)
        found.append(text[at:end])
        at = end
    return found


class CountedText:
    """A text with a tree of the characters and tokens of its segments; row 1 holds the totals."""

    def __init__(self, text: str, encoder: Encoder, tree: np.ndarray | None = None):
        self.text, self.encoder, self.encoded_chars = text, encoder, 0
        if tree is not None:
            self.tree = tree
            return
        parts = _segments(text)
        width = 1 << max(0, len(parts) - 1).bit_length()
        self.tree = np.zeros((2 * width, 2), np.int64)
        for i, part in enumerate(parts):
            self.tree[width + i] = len(part), self._count(part)
        for node in range(width - 1, 0, -1):
            self.tree[node] = self.tree[2 * node] + self.tree[2 * node + 1]

    @property
    def tokens(self) -> int:
        return int(self.tree[1, 1])

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encoder.encode(text))

    def _segment_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf begins."""
        node, begin = 1, 0
        while node < len(self.tree) // 2:
            node *= 2
            if place >= begin + self.tree[node, 0] and self.tree[node + 1, 0]:
                begin += int(self.tree[node, 0])
                node += 1
        return node, begin

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        change = np.array([chars, tokens]) - self.tree[leaf]
        while leaf:
            self.tree[leaf] += change
            leaf //= 2

    def edit(self, at: int, removed: int, added: str) -> None:
        """Replace ``removed`` characters from ``at`` on by ``added``; places beyond the text are moved to its end."""
        at = min(max(at, 0), len(self.text))
        removed = min(max(removed, 0), len(self.text) - at)
        first, begin = self._segment_at(max(0, at - 1))
        last, last_begin = self._segment_at(min(at + removed, max(0, len(self.text) - 1)))
        end = last_begin + int(self.tree[last, 0])
        self.text = self.text[:at] + added + self.text[at + removed :]
        end += len(added) - removed
        while begin and not _CUT.match(self.text, begin - 1):
            first, begin = self._segment_at(begin - 1)
        while end < len(self.text) and not (end and _CUT.match(self.text, end - 1)):
            last, old = self._segment_at(end - len(added) + removed)
            end = old + int(self.tree[last, 0]) + len(added) - removed
        tokens = self._count(self.text[begin:end])
        for leaf in range(first + 1, last + 1):
            self._set(leaf, 0, 0)
        self._set(first, end - begin, tokens)


def _mapped(df: DataFrame, change, tokenizer: str | None, carried: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(vocabulary_path(tokenizer)))
        for batch in batches:
            rows = [change(row, encoder) for row in (r.as_py() for r in batch.to_struct_array())]
            if rows:
                made = pa.RecordBatch.from_pylist(rows)
                columns = [*made.columns, *(batch.column(c) for c in carried)]
                yield pa.RecordBatch.from_arrays(columns, names=[*made.schema.names, *carried])

    fields = [*StructType.fromDDL(_COUNTED).fields, *(df.schema[c] for c in carried)]
    return df.mapInArrow(run, StructType(fields))


_COUNTED = "doc_id long, text string, tree array<long>, n_tokens long, encoded_chars long"


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``n_tokens`` and the ``tree`` that lets :func:`apply_edits` update the count.

    NULL and empty texts have no tokens. ``tokenizer`` is the path of a tokenizer file.
    """

    def count(row: dict, encoder: Encoder) -> dict:
        return _state(row["doc_id"], CountedText(row["text"] or "", encoder))

    return _mapped(docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text"), count, tokenizer, [])


def _state(doc_id: int | None, text: CountedText) -> dict:
    return {
        "doc_id": doc_id,
        "text": text.text,
        "tree": text.tree.ravel(),
        "n_tokens": text.tokens,
        "encoded_chars": text.encoded_chars,
    }


def apply_edits(counted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The rows of :func:`count_tokens` after their column ``edits``, applied in order.

    An edit (``at``, ``removed``, ``added``) refers to the text as the edits before it left it.
    ``encoded_chars`` tells how many characters were encoded again. A NULL edit, or one without a place,
    changes nothing; a NULL length removes nothing, and a NULL text adds nothing.
    Further columns are kept.
    """

    def change(row: dict, encoder: Encoder) -> dict:
        text = CountedText(row["text"], encoder, np.array(row["tree"]).reshape(-1, 2))
        for edit in row["edits"] or []:
            if edit and edit["at"] is not None:
                text.edit(edit["at"], edit["removed"] or 0, edit["added"] or "")
        return _state(row["doc_id"], text)

    carried = [c for c in counted.columns if c not in {*StructType.fromDDL(_COUNTED).names, "edits"}]
    return _mapped(counted.select("doc_id", "text", "tree", "edits", *carried), change, tokenizer, carried)
