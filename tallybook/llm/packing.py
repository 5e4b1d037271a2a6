"""Packing token pieces into as few sequences as possible, with a proof of how few there can be.

Each task packs its share of the pieces by best fit, longest first. Dual feasible functions turn the lengths into weights
of which no sequence can hold more than one sequence's worth, whatever its pieces; the sum of weights, rounded up, is a
number of sequences that no packing can beat. A task that meets this bound is certified: its sequences stand, but for the
emptiest one. The pieces of all sequences with room in tasks that miss it, and of those emptiest ones, are dealt out anew
and packed again, until the bound over all of them is met, one task packs them all, or dealing them out no longer pays.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.byte_tokens import byte_tokens
from tallybook.llm.text import map_batches, stored, text_groups


def fewest_sequences(lengths: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``lengths[n]`` counts the pieces of length n, and the last
    length is that of a sequence."""
    capacity, n = len(lengths) - 1, np.arange(len(lengths))
    best = 0
    for low in range(capacity // 2 + 1):  # pieces too long to share with a piece of length low fill a sequence
        weight = np.where(n > capacity - low, capacity, np.where(n < low, 0, n))
        best = max(best, -(-int(weight @ lengths) // capacity))
    for k in range(1, 33):  # lengths count in steps of a (k + 1)-th of a sequence, of which k fill it
        weight = np.where((k + 1) * n % capacity == 0, k * n, (k + 1) * n // capacity * capacity)
        best = max(best, -(-int(weight @ lengths) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and place in it, and the room left in each sequence."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []  # bit n of rooms: some sequence has room for exactly n
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            s = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, s = capacity, len(left)
            left.append(0)
        sequence[i], offset[i], left[s] = s, capacity - room, room - length
        if room > length:
            with_room[room - length].append(s)
            rooms |= 1 << (room - length)
    return sequence, offset, np.array(left, np.int64)


def token_pieces(docs: DataFrame, spec: str, capacity: int = 1024, end_token: int = 2, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Every document's ids, followed by ``end_token``, in pieces of at most ``capacity``.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit numbers) and their ``ids_crc32``. Only longer documents are cut; their first piece may be the shorter
    one. Null and empty texts have the end token only. Other columns are ignored, whatever their names.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    names = [id_col, "piece", "start", "length", "token_ids", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = byte_tokens(shared.value), np.array([end_token], "<u4").tobytes()
        for batch in batches:
            row = 0
            for texts in text_groups(batch.column("text")):
                owner, rest = [], []
                for text in texts:
                    ids = tokens.encode(text).astype("<u4").tobytes() + end
                    cuts = [0, *range((len(ids) // 4 - 1) % capacity + 1, len(ids) // 4 + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * a:4 * b]
                        owner.append(row)
                        rest.append((k, a, b - a, part, zlib.crc32(part)))
                    row += 1
                types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)),
                                                  *(pa.array(c, t) for c, t in zip(zip(*rest), types))], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), cut,
                       f"`{id_col}` {id_type}, piece int, start bigint, length bigint, token_ids binary, ids_crc32 bigint")


def _pack_tasks(pieces: DataFrame, capacity: int, turn: int) -> DataFrame:
    """Packs the pieces of each task; ``waiting`` marks those that the next turn may place better."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            lengths = table["length"].to_numpy()
            sequence, offset, left = best_fit(lengths, capacity)
            gap = len(left) > fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
            again = left > 0 if gap else (np.arange(len(left)) == left.argmax()) & (left > 0)
            first = turn << 56 | TaskContext.get().partitionId() << 32
            for name, column in (("sequence_id", first + sequence), ("offset", offset), ("waiting", again[sequence])):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches(max_chunksize=10_000)

    return map_batches(pieces, packed, pieces.withColumns(
        {"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long"), "waiting": F.lit(True)}).schema)


def pack(pieces: DataFrame, capacity: int = 1024, pieces_a_task: int = 500_000, least_saving: float = 0.001) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to every piece (``length``), so that sequences hold at most ``capacity`` and have
    no gaps between pieces.

    Pieces are dealt out again as long as this saves more than ``least_saving`` of their sequences. All columns stay,
    but those named ``sequence_id``, ``offset`` or ``waiting`` are replaced; they move with every turn, so keep them
    narrow. The more pieces a task packs, the closer it comes to the bound. Lengths must lie between 1 and ``capacity``: other pieces, and those without a length, get no sequence.
    """
    rows = stored(pieces.drop("sequence_id", "offset", "waiting").withColumn("length", F.col("length").cast("long")), "pieces")
    fits = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    none = F.lit(None).cast("long")
    done = [rows.where(~fits).withColumns({"sequence_id": none, "offset": none})]
    left, kept, turn = rows.where(fits), None, 0
    while True:
        tasks = max(1, math.ceil(left.count() / pieces_a_task))
        packed = stored(_pack_tasks(left.repartition(tasks), capacity, turn), "packed")
        counts = packed.groupBy("waiting", "length").agg(F.count("*").alias("n"), F.count_if(F.col("offset") == 0).alias("sequences")).collect()
        made = sum(r["sequences"] for r in counts)
        if kept and made >= kept[1]:
            done.append(kept[0])  # the earlier packing was as good
            break
        lengths = np.zeros(capacity + 1, np.int64)
        for r in counts:
            lengths[r["length"]] += r["n"] * r["waiting"]
        waiting = sum(r["sequences"] for r in counts if r["waiting"])
        if tasks == 1 or waiting <= fewest_sequences(lengths) or kept and made > kept[1] * (1 - least_saving):
            done.append(packed)
            break
        done.append(packed.where("NOT waiting"))
        kept = packed.where("waiting"), waiting
        left, turn = kept[0].select(rows.columns), turn + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part.drop("waiting"))
    return out


def join_pieces(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id`` and the ``token_ids`` of its pieces, one after the other."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.where("sequence_id IS NOT NULL").groupBy("sequence_id").agg(
        F.aggregate(pieces, F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids"))
