"""Removal of byte strings that an earlier document already has.

Finding every repeated string of 50 bytes is suffix sorting cut off at that length. It is
done by refining buckets. Identifiers of 24-byte strings come first; the identifier of a
longer string is derived from those at its start and at a later offset, reusing each level
for the next. Only buckets that hold strings of several documents are refined.

Positions enter the first buckets by the least 24-byte identifier within their 50 bytes.
Neighbouring positions mostly share it, so a whole stretch of them is one entry, about one
for every 14 bytes. Where all stretches of a bucket are equal, the smallest document owns
them and nothing is left to do. Only where they differ are single positions compared.

Texts are dealt into blocks. A block sends its entries, packed and with copies merged, to
the buckets and gets one code for each entry back; both sides sort alike, so codes need no
keys. Whatever is repeated within a block is thus counted once, however often it occurs.
Texts and entries are compressed before they are shuffled, since together they are several
times the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.text import table
from strata.session import shuffle_partitions

LENGTH = 50
SEED = 24
#: Bytes kept of each key. Equal strings must agree in two keys.
KEY_BYTES = 6
KEY_MASK = np.uint64((1 << 8 * KEY_BYTES) - 1)
CODEC = "zstd"
#: Stands for a missing id.
LAST_ID = np.iinfo(np.int64).max
#: Bytes of text handled at a time.
SLICE = 1 << 16
#: What a bucket answers for an entry: an earlier document has all of it, has none of it, or may have some of it.
REPEATED, OWNED, MIXED = 1, 0, 2

_MESSAGE = "block long, bucket long, level int, entries int, data binary"
_PACKED = "block long, data binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each batch as one compressed value for each block."""
    options = pa.ipc.IpcWriteOptions(compression=CODEC)
    for batch in batches:
        rows = pa.table({"block": batch.column("block"), "doc_id": batch.column("doc_id"), "text": batch.column("text")})
        block = rows.column("block").to_numpy()
        order = np.argsort(block, kind="stable")
        packed = []
        for at in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if order.size else []:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
                stream.write_table(rows.take(pa.array(at)).combine_chunks())
            packed.append((int(block[at[0]]), sink.getvalue().to_pybytes()))
        numbers, data = zip(*packed) if packed else ((), ())
        yield pa.record_batch({"block": pa.array(numbers, pa.int64()), "data": pa.array(data, pa.binary())})


def _unpack(packed: pa.Table) -> pa.Table:
    """The rows of one block that :func:`_pack` packed."""
    return pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in packed.column("data"))


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifiers of strings made of two parts, from the identifiers of the parts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def _identifiers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: the least 24-byte identifier within its 50 bytes, and the identifier of all 50."""
    ids = text.astype(np.uint64)
    for size in (1, 2, 4):
        ids = (ids[:-size] << np.uint64(8 * size)) | ids[size:]
    seeds = _mix(_mix(ids[:-16], ids[8:-8]), ids[16:])
    longer = _mix(seeds[:-SEED], seeds[SEED:])
    rest = LENGTH - 2 * SEED
    least = seeds
    for size in (1, 2, 4, 8, LENGTH - SEED + 1 - 16):
        least = np.minimum(least[:-size], least[size:])
    return least, _mix(longer[:-rest], longer[rest:])


def _stretches(least: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last position of each stretch of valid positions with the same least identifier.

    Stretches are cut to ``LENGTH`` positions, so that their ends determine all of their text.
    """
    change = np.flatnonzero((least[1:] != least[:-1]) | (valid[1:] != valid[:-1])) + 1
    first = np.concatenate([[0], change])
    last = np.concatenate([change, [least.size]]) - 1
    first, last = first[valid[first]], last[valid[first]]
    while (long := last - first >= LENGTH).any():
        middle = first[long] + LENGTH
        first, last = np.concatenate([first, middle]), np.concatenate([np.where(long, first + LENGTH - 1, last), last[long]])
    return first, last


def _new(key: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where a pair of keys differs from the one before."""
    return np.concatenate([[True], (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])])[: key.size]


class _Entries:
    """Distinct pairs of keys in order, each with its smallest document; ``entry`` maps the input to them."""

    def __init__(self, key: np.ndarray, whole: np.ndarray, ids: np.ndarray):
        # The first key and the start of the second almost always tell all entries apart.
        order = np.argsort((key << np.uint64(16)) | (whole >> np.uint64(32)))
        first, second = key[order], whole[order]
        new = _new(first, second)
        if (new & ~_new(first, second >> np.uint64(32))).any():
            order = np.lexsort((whole, key))
            first, second = key[order], whole[order]
            new = _new(first, second)
        self.entry = np.empty(key.size, np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.key, self.whole = first[new], second[new]
        self.ids = np.minimum.reduceat(ids[order], np.flatnonzero(new)) if ids.size else ids

    def by_bucket(self, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
        bucket = (self.key % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        return ((int(bucket[at[0]]), at) for at in np.split(order, cuts) if at.size)

    def messages(self, block: int, level: int, buckets: int) -> pa.Table:
        """A row for each bucket: the steps between the sorted first keys, the second keys, then the ids.

        Bytes of equal rank lie together, which compresses well.
        """
        rows = []
        for bucket, at in self.by_bucket(buckets):
            columns = (np.diff(self.key[at], prepend=np.uint64(0)), KEY_BYTES), (self.whole[at], KEY_BYTES), (self.ids[at], 8)
            data = b"".join(c.view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes() for c, size in columns)
            rows.append((block, bucket, level, at.size, pa.compress(data, CODEC, asbytes=True)))
        return _messages(rows)

    def codes(self, answers: pa.Table, level: int, buckets: int) -> np.ndarray:
        """What the buckets answered for every entry."""
        columns = (answers.column(c).to_pylist() for c in ("level", "bucket", "data"))
        data = {bucket: codes for at, bucket, codes in zip(*columns) if at == level}
        codes = np.zeros(self.key.size, np.uint8)
        for bucket, at in self.by_bucket(buckets):
            codes[at] = np.frombuffer(data[bucket], np.uint8)
        return codes


def _messages(rows: list[tuple]) -> pa.Table:
    kinds = {"block": pa.int64(), "bucket": pa.int64(), "level": pa.int32(), "entries": pa.int32(), "data": pa.binary()}
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.table({name: pa.array(c, kind) for (name, kind), c in zip(kinds.items(), columns)})


def _unpacked(entries: int, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys and ids that :meth:`_Entries.messages` packed."""
    size = entries * (2 * KEY_BYTES + 8)
    ranks = np.frombuffer(pa.decompress(data, size, CODEC), np.uint8).reshape(-1, entries)
    values = np.zeros((3, entries, 8), np.uint8)
    for value, part in zip(values, np.split(ranks, [KEY_BYTES, 2 * KEY_BYTES])):
        value[:, : len(part)] = part.T
    return np.cumsum(values[0].view(np.uint64)[:, 0]), values[1].view(np.uint64)[:, 0], values[2].view(np.int64)[:, 0]


def _compare(rows: pa.Table) -> pa.Table:
    """Answer each block, for every entry that it sent to one bucket, what earlier documents have of it."""
    block, bucket, level, entries, data = (rows.column(c).to_pylist() for c in rows.column_names)
    key, whole, ids = map(np.concatenate, zip(*map(_unpacked, entries, data)))
    merged = _Entries(key, whole, ids)
    start = np.flatnonzero(np.concatenate([[True], merged.key[1:] != merged.key[:-1]]))
    several = np.minimum.reduceat(merged.ids, start) != np.maximum.reduceat(merged.ids, start)
    mixed = np.repeat(several, np.diff(np.append(start, merged.key.size)))
    codes = np.where(merged.ids[merged.entry] < ids, REPEATED, np.where(mixed[merged.entry], MIXED, OWNED))
    answers = np.split(codes.astype(np.uint8), np.cumsum(entries)[:-1])
    return _messages([(b, k, v, n, a.tobytes()) for b, k, v, n, a in zip(block, bucket, level, entries, answers)])


class _Block:
    """The texts of one block with their stretches of positions."""

    def __init__(self, packed: pa.Table, buckets: int):
        rows = _unpack(packed)
        self.buckets = buckets
        self.number = rows.column("block")[0].as_py()
        self.doc_ids = rows.column("doc_id")
        self.ids = np.array([LAST_ID if i is None else i for i in self.doc_ids.to_pylist()], np.int64)
        self.texts = [t.as_py() or b"" for t in rows.column("text").cast(pa.binary())]
        found = [self._scan(batch) for batch in self._slices()] or [_NO_STRETCHES]
        sizes = np.cumsum([0, *(f[-1].size for f in found)])
        self.doc, self.at, self.size, string, key, whole, self.strings = map(np.concatenate, zip(*found))
        self.string = string + np.repeat(sizes[:-1], [f[0].size for f in found])
        self.stretches = _Entries(key & KEY_MASK, whole & KEY_MASK, self.ids[self.doc])

    def _slices(self) -> Iterator[list[tuple[int, int, bytes]]]:
        """Documents, or overlapping slices of long ones, gathered up to about ``SLICE`` bytes."""
        batch, size = [], 0
        for doc, text in enumerate(self.texts):
            for at in range(0, len(text) - LENGTH + 1, SLICE):
                piece = text[at : at + SLICE + LENGTH - 1]
                batch.append((doc, at, piece))
                size += len(piece)
                if size >= SLICE:
                    yield batch
                    batch, size = [], 0
        if batch:
            yield batch

    def _scan(self, batch: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        doc, at, pieces = zip(*batch)
        least, strings = _identifiers(np.frombuffer(b"".join(pieces), np.uint8))
        lengths = np.array(list(map(len, pieces)))
        begins = np.cumsum(lengths) - lengths
        valid = np.zeros(least.size, bool)
        for begin, length in zip(begins, lengths):
            valid[begin : begin + length - LENGTH + 1] = True
        first, last = _stretches(least, valid)
        piece = np.searchsorted(begins, first, "right") - 1
        whole = _mix(strings[first], strings[last]) + (last - first).astype(np.uint64)
        place = np.array(at)[piece] + first - begins[piece]
        return np.array(doc)[piece], place, last - first + 1, first, least[first], whole, strings

    def refine(self, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Entries]:
        """Which stretches are repeated; of those that may be in part, each position's stretch and offset, and the strings there."""
        entry, least = self.stretches.entry, self.stretches.ids
        codes = self.stretches.codes(answers, 1, self.buckets)[entry]
        repeated = (codes == REPEATED) | (self.ids[self.doc] > least[entry])
        stretch = np.flatnonzero((codes == MIXED) & ~repeated)
        sizes = self.size[stretch]
        offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stretch = np.repeat(stretch, sizes)
        string = self.strings[self.string[stretch] + offset]
        # The second key holds only what the first leaves out, at the end by which entries are told apart.
        rest = string >> np.uint64(48) << np.uint64(32)
        return repeated, stretch, offset, _Entries(string & KEY_MASK, rest, self.ids[self.doc[stretch]])

    def removed(self, answers: pa.Table) -> list[np.ndarray]:
        """For each text, which of its bytes lie in a string that an earlier document has."""
        repeated, stretch, offset, strings = self.refine(answers)
        own = self.ids[self.doc[stretch]]
        single = (strings.codes(answers, 2, self.buckets)[strings.entry] == REPEATED) | (own > strings.ids[strings.entry])
        change = [np.zeros(len(t) + 1, np.int32) for t in self.texts]
        starts = np.concatenate([self.at[repeated], (self.at[stretch] + offset)[single]])
        ends = np.concatenate([(self.at + self.size)[repeated], (self.at[stretch] + offset + 1)[single]]) + LENGTH - 1
        docs = np.concatenate([self.doc[repeated], self.doc[stretch][single]])
        for doc, start, end in zip(docs.tolist(), starts.tolist(), ends.tolist()):
            change[doc][start] += 1
            change[doc][end] -= 1
        return [np.cumsum(c[:-1]) > 0 for c in change]


_NO_STRETCHES = (*[np.empty(0, np.int64)] * 4, *[np.empty(0, np.uint64)] * 3)


def _cut_out(rows: pa.Table, removed: list[np.ndarray], texts: list[bytes]) -> pa.Table:
    spans, kept = [], []
    for text, gone in zip(texts, removed):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]]))).reshape(-1, 2).tolist()
        spans.append([{"start": a, "end": b} for a, b in edges])
        kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if edges else text)
    pairs = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    sizes = pa.array(map(len, texts), pa.int64())
    return pa.table({"doc_id": rows, "n_bytes": sizes, "spans": pa.array(spans, pairs), "kept": pa.array(kept, pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (bytes, end exclusive) and the ``kept`` bytes of every text.

    A byte is removed if a string of ``LENGTH`` bytes around it also starts in a document with a
    smaller id. NULL texts count as empty. Rows that share an id don't affect each other; a NULL
    id counts as larger than all others.
    """
    parts = shuffle_partitions(docs.sparkSession)
    # A block sends a message to every bucket, so fewer, larger buckets keep messages few on large clusters.
    blocks, buckets = 2 * parts, max(1, parts // 2)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    dealt = docs.select(block.cast("long").alias("block"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    dealt = dealt.mapInArrow(_pack, _PACKED).groupBy("block")

    def send(rows: pa.Table) -> pa.Table:
        own = _Block(rows, buckets)
        return own.stretches.messages(own.number, 1, buckets)

    def send_mixed(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(rows, buckets)
        return own.refine(answers)[-1].messages(own.number, 2, buckets)

    def finish(rows: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(rows, buckets)
        return _cut_out(own.doc_ids, own.removed(answers), own.texts)

    whole = dealt.applyInArrow(send, _MESSAGE).groupBy("bucket").applyInArrow(_compare, _MESSAGE)
    mixed = dealt.cogroup(whole.groupBy("block")).applyInArrow(send_mixed, _MESSAGE)
    single = mixed.groupBy("bucket").applyInArrow(_compare, _MESSAGE)
    answers = whole.unionByName(single).groupBy("block")
    result = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    return dealt.cogroup(answers).applyInArrow(finish, result)


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document earlier documents already have, and a digest of the rest."""
    found = without_repeats(table(spark, source_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
