"""Removal of repeated passages by a difference-cover suffix sort, bounded to the passage length.

A byte is removed if it lies in a 50-byte string that also starts in a document with a smaller id. Only the first
50 bytes of suffixes matter, so their order is never needed beyond that depth:

1. *Sampled tuples.* Positions whose remainder modulo 31 lies in a difference cover are sampled, a fifth of all. Two
   equal 50-byte strings always hold a pair of sampled positions at one offset, wherever their documents start. The
   20-byte tuples there are sorted over the whole corpus, and equal neighbours share a name.
2. *Names.* A tuple with a name of its own rules out every 50-byte string for which it is the witness; strings that
   hold no shared name are done. A name already reaches the remaining 30 bytes from any string that holds it, so no
   second level of names is needed at this depth.
3. *Remaining suffixes.* What is left is merged: runs of strings go, with their text, to where every equal string
   must go too (by the smallest hash of their 8-byte parts), are sorted there, and neighbours are compared in full.
   Strings around a phrase that much of the corpus holds all meet in one place, so they are compared a share at a time.

Texts are packed into chunks of documents; chunks send each tuple and each string once, a string with its smallest id,
so a passage with very many copies costs one entry a chunk. Copies within a chunk follow the one that was sent. ``chunk_bytes`` and ``bucket_bytes`` should grow with the corpus, as every chunk writes to every bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, whole_text
from tallybook.session import fresh_path

LENGTH, PERIOD, TUPLE, PART = 50, 31, 20, 8
#: Every difference modulo 31 occurs between two of these.
COVER = (1, 5, 11, 24, 25, 27)
#: Chunks that are read at once from the packed texts, so that memory does not grow with the files.
GROUP_CHUNKS = 8
#: Strings that are compared at once where equal strings meet. Others wait as plain text, at a few bytes each.
STRINGS_AT_ONCE = 1 << 20
#: Bits of a tuple's hash that are sorted. A chance match only leaves a string for the full comparison.
NAME_BITS = 40

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as one compressed value; bytes of equal weight lie together."""
    parts = [len(arrays).to_bytes(1, "little")]
    for a in arrays:
        planes = a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()
        parts += [a.dtype.str.encode().ljust(4), len(a).to_bytes(8, "little"), planes]
    return zstandard.compress(b"".join(parts), 1)


def _unpack(value: bytes) -> list[np.ndarray]:
    data, out = zstandard.decompress(value), []
    at = 1
    for _ in range(data[0]):
        kind, n = np.dtype(data[at:at + 4].decode().strip()), int.from_bytes(data[at + 4:at + 12], "little")
        at += 12
        planes = np.frombuffer(data, np.uint8, n * kind.itemsize, at).reshape(kind.itemsize, n)
        out.append(np.ascontiguousarray(planes.T).view(kind).reshape(n))
        at += n * kind.itemsize
    return out


def _loads(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number; the text ends with padding."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))


def _mixed(*numbers: np.ndarray) -> np.ndarray:
    h = numbers[0] * _A
    for x in numbers[1:]:
        h = (h ^ (h >> np.uint64(29))) * _B + x * _A
    h ^= h >> np.uint64(32)
    return h * _B


def _equal_strings(loads: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the positions that puts equal strings together and else keeps them as they were, and where each
    group starts in it."""
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    order = np.argsort(_mixed(*(loads[at + k] for k in offsets)), kind="stable")
    ordered = at[order]
    differs = np.ones(len(order), bool)
    differs[1:] = False
    for k in offsets:  # neighbours are compared in all their bytes
        column = loads[ordered + k]
        differs[1:] |= column[1:] != column[:-1]
    return order, np.flatnonzero(differs)


def _held_before(text: np.ndarray, ends: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which strings also occur under a smaller id. The text holds runs of strings, one after the other; ``ends`` counts
    the strings up to the end of each run, and ``owner`` is the run's id."""
    total, loads = int(ends[-1]), _loads(text)
    shares = -(-total // STRINGS_AT_ONCE)
    share, out = np.zeros(total, np.uint16 if shares < 1 << 16 else np.uint32), np.zeros(total, bool)
    if shares > 1:
        for a in range(0, total, STRINGS_AT_ONCE):
            number = np.arange(a, min(a + STRINGS_AT_ONCE, total))
            at = number + (LENGTH - 1) * np.searchsorted(ends, number, side="right")
            share[a:a + len(at)] = _mixed(*(loads[at + k] for k in (0, 14, 28, LENGTH - 8))) % np.uint64(shares)
    for k in range(shares):
        number = np.flatnonzero(share == k)
        if len(number):
            run = np.searchsorted(ends, number, side="right")
            order, firsts = _equal_strings(loads, number + (LENGTH - 1) * run)
            ids = owner[run[order]]
            least = np.minimum.reduceat(ids, firsts)
            out[number[order]] = ids > np.repeat(least, np.diff(firsts, append=len(order)))
    return out


class Chunk:
    """The documents of one row of packed text."""

    def __init__(self, ids: bytes, sizes: bytes, text: bytes) -> None:
        (self.ids,), (self.sizes,) = _unpack(ids), _unpack(sizes)
        self.text = np.frombuffer(zstandard.decompress(text) + bytes(64), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.n = int(self.sizes.sum())
        self.owner = np.repeat(self.ids, self.sizes)

    def names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct tuple names, the sampled positions, and the name of each."""
        place = np.arange(self.n, dtype=np.int64)
        inside = place - np.repeat(self.starts, self.sizes)
        sampled = np.isin(np.arange(PERIOD), COVER)[inside % PERIOD]
        sampled &= inside + TUPLE <= np.repeat(self.sizes, self.sizes)
        at, loads = place[sampled], _loads(self.text)
        names = _mixed(loads[at], loads[at + 8], loads[at + TUPLE - 8]) >> np.uint64(64 - NAME_BITS)
        distinct, which, counts = np.unique(names, return_inverse=True, return_counts=True)
        self.twice = counts > 1
        return distinct, at, which

    def _holding(self, found: np.ndarray) -> np.ndarray:
        """Whether the string at each position holds one of the found tuples."""
        marks = np.zeros(self.n + 1, np.int32)
        np.add.at(marks, np.maximum(found - (LENGTH - TUPLE), 0), 1)
        np.add.at(marks, found + 1, -1)
        ends = np.repeat(self.starts + self.sizes, self.sizes)
        return (np.cumsum(marks[:-1]) > 0) & (np.arange(self.n) + LENGTH <= ends)

    def copies(self, at: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strings that occur before in this chunk, by id and position, and the first occurrence of each."""
        places = np.flatnonzero(self._holding(at[self.twice[which]]))
        places = places[np.argsort(self.owner[places], kind="stable")]
        order, firsts = _equal_strings(_loads(self.text), places)
        places = places[order]
        heads = np.repeat(places[firsts], np.diff([*firsts, len(places)])) if len(places) else places
        later = places != heads
        return places[later], heads[later]

    def runs(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of strings that hold a name shared with other chunks, each string once: first position, number of
        strings, and where they go."""
        _, at, which = self.names()
        open_ = self._holding(at[shared[which]])
        open_[self.copies(at, which)[0]] = False
        loads = _loads(self.text)
        smallest, width, span = _mixed(loads[:self.n]), 1, LENGTH - PART + 1
        while width * 2 <= span:
            smallest[:-width] = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        smallest[:width - span] = np.minimum(smallest[:width - span], smallest[span - width:])
        first = open_.copy()
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        first[1:] &= ~open_[:-1] | (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(first)
        number = np.bincount(np.cumsum(first)[open_] - 1, minlength=len(starts)) if len(starts) else np.zeros(0, np.int64)
        return starts, number, smallest[starts]


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _packed(docs: DataFrame, id_col: str, text_col: str, chunk_bytes: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            values = (number, _pack(np.array(ids, np.int64)), _pack(np.array([len(t) for t in texts], np.int64)),
                      zstandard.compress(b"".join(texts), 3), size)
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["chunk", "ids", "sizes", "text", "size"])

        for batch in batches:
            for i, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = t.as_py()
                ids.append(i)
                texts.append(text)
                size += len(text)
                if size >= chunk_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    rows = docs.select(F.col(id_col).cast("long"), F.encode(whole_text(text_col), "UTF-8"))
    path = fresh_path(docs.sparkSession, "packed-texts")
    map_batches(rows, pack, "chunk bigint, ids binary, sizes binary, text binary, size bigint") \
        .write.option("parquet.block.row.count.limit", GROUP_CHUNKS).parquet(path)
    return docs.sparkSession.read.parquet(path)


def _batch(columns: dict[str, list], binary: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, pa.binary() if k in binary else pa.int64()) for k, v in columns.items()], list(columns))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: column[k].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def _by_bucket(rows: Iterator[dict]) -> Iterator[list[dict]]:
    held: list[dict] = []
    for row in rows:
        if held and held[0]["bucket"] != row["bucket"]:
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk_bytes: int = 1 << 20,
                             bucket_bytes: int = 1 << 22) -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept`` (the bytes
    that stay) and ``removed`` (start and end of every removed run).

    Texts are taken as UTF-8 bytes, null as empty; strings are judged on the input. Rows that repeat an id count as one
    document for that test, so they never remove each other. Ids must be whole numbers; other columns are ignored.
    """
    packed = _packed(docs, id_col, text_col, chunk_bytes)
    total = packed.agg(F.sum("size")).first()[0] or 0
    buckets = max(8, -(-total // bucket_bytes))
    chunks = packed.repartition(buckets, "chunk")  # a set number, as the work is far more than the packed bytes tell
    cuts = (np.arange(1, buckets) * (2**NAME_BITS // buckets)).astype(np.uint64)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            names = Chunk(row["ids"], row["sizes"], row["text"]).names()[0]
            parts = np.split(names, np.searchsorted(names, cuts))
            values = [_pack(np.diff(p, prepend=np.uint64(0))) for p in parts]
            yield _batch({"bucket": list(range(buckets)), "chunk": [row["chunk"]] * buckets, "value": values}, ("value",))

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(_rows(batches)):
            lists = [np.cumsum(_unpack(r["value"])[0], dtype=np.uint64) for r in rows]
            order = np.argsort(names := np.concatenate(lists), kind="stable")
            same = names[order][1:] == names[order][:-1]
            shared = np.zeros(len(names), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            bits = [np.packbits(p).tobytes() + len(p).to_bytes(8, "little") for p in np.split(shared, np.cumsum([len(x) for x in lists])[:-1])]
            yield _batch({"bucket": [r["bucket"] for r in rows], "chunk": [r["chunk"] for r in rows], "value": bits}, ("value",))

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row["ids"], row["sizes"], row["text"])
            bits = [np.unpackbits(np.frombuffer(v[:-8], np.uint8), count=int.from_bytes(v[-8:], "little"))
                    for v in (r["value"] for r in sorted(row["replies"], key=lambda r: r["bucket"]))]
            starts, number, to = chunk.runs(np.concatenate(bits).astype(bool))
            bucket = (to % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            starts, number, bucket = starts[order], number[order], bucket[order]
            owner = chunk.ids[np.searchsorted(chunk.starts + chunk.sizes, starts, side="right")]
            out: dict[str, list] = {"bucket": [], "chunk": [], "value": []}
            edges = np.searchsorted(bucket, np.arange(buckets + 1))
            for b, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
                if i < j:
                    text = chunk.text[_spread(starts[i:j], number[i:j] + LENGTH - 1)]
                    out["bucket"].append(b)
                    out["chunk"].append(row["chunk"])
                    out["value"].append(_pack(np.diff(starts[i:j], prepend=0).astype(np.int32), number[i:j].astype(np.int32),
                                              np.diff(owner[i:j], prepend=0), text))
            yield _batch(out, ("value",))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(_rows(batches)):
            parts = [_unpack(r["value"]) for r in rows]
            text = np.concatenate([*(p.pop() for p in parts), np.zeros(64, np.uint8)])
            owner = np.concatenate([np.cumsum(p[2], dtype=np.int64) for p in parts])
            gone = _held_before(text, np.cumsum(np.concatenate([p[1] for p in parts]), dtype=np.int64), owner)
            values, done = [], 0
            for starts, number, _ in parts:
                place = _spread(np.cumsum(starts, dtype=np.int64), number.astype(np.int64))
                own = np.sort(place[gone[done:done + len(place)]])
                done += len(place)
                heads = np.flatnonzero(np.diff(own, prepend=-9) != 1)
                values.append(_pack(own[heads].astype(np.int64), np.diff(heads, append=len(own)).astype(np.int32)))
            yield _batch({"bucket": [r["bucket"] for r in rows], "chunk": [r["chunk"] for r in rows], "value": values}, ("value",))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row["ids"], row["sizes"], row["text"])
            marks = np.zeros(chunk.n + 1, np.int32)
            for reply in row["replies"] or []:
                first, number = _unpack(reply["value"])
                np.add.at(marks, first, 1)
                np.add.at(marks, first + number, -1)
            strings = np.cumsum(marks[:-1]) > 0
            later, heads = chunk.copies(*chunk.names()[1:])
            strings[later] = strings[heads] | (chunk.owner[later] > chunk.owner[heads])
            # A byte goes if one of the strings that reach it does.
            reached = np.cumsum(strings, dtype=np.int64)
            reached[LENGTH:] -= reached[:-LENGTH].copy()
            gone = reached > 0
            out: list[list] = [[], [], [], [], [], []]
            for i, start, size in zip(chunk.ids.tolist(), chunk.starts.tolist(), chunk.sizes.tolist()):
                mask = gone[start:start + size]
                turns = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                body = chunk.text[start:start + size][~mask].tobytes()
                for held, value in zip(out, (i, size, int(mask.sum()), len(turns), body, turns.tolist())):
                    held.append(value)
            kinds = (*(pa.int64(),) * 4, pa.binary(), pa.list_(pa.list_(pa.int64())))
            yield pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)], ["id", "n_bytes", "n_removed", "n_spans", "kept", "removed"])

    message = "bucket bigint, chunk bigint, value binary"

    def exchanged(rows: DataFrame, answer) -> DataFrame:
        """Sends messages to their buckets and gathers the answers for each chunk."""
        replies = map_batches(rows.repartition(buckets, "bucket").sortWithinPartitions("bucket", "chunk"), answer, message)
        return replies.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "value")).alias("replies"))

    names = exchanged(map_batches(packed.select("chunk", "ids", "sizes", "text"), sampled, message), named)
    told = ("chunk", "ids", "sizes", "text", "replies")
    # Both joins keep every chunk, so that they share one shuffle of the texts.
    strings = exchanged(map_batches(chunks.join(names, "chunk", "left").select(*told), remaining, message), compared)
    return map_batches(chunks.join(strings, "chunk", "left").select(*told), kept, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                       "kept binary, removed array<array<bigint>>").withColumnRenamed("id", id_col)
