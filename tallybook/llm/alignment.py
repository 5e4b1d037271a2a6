"""Aligning the tokens of two tokenizers over the bytes they stand for.

All work on tokens is done on Arrow arrays: the ids of a group of documents are one flat list with parent indices, the
places where tokens end are cumulative sums of token lengths within each document, and a hash join on (document, end)
pairs up the two sides. Sorted by end, every joined row is one link, an overlap of a token of the one side with a token
of the other. Tasks count the pairs of linked ids they see, and Spark adds those counts up over the corpus.

Each document is then weighed by the corpus-wide counts of its links. Pairs that make up at least a ``most_pairs``-th of
all links, of which there can be no more than ``most_pairs``, are sent to all tasks; the links of all other pairs, none
of which is frequent, meet their counts in a join.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.llm.byte_tokens import byte_tokens
from tallybook.llm.text import map_batches, stored, text_groups

#: Distinct pairs of ids that a task counts before it hands them on.
HELD_PAIRS = 300_000


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer that puts a space before each text (B)."""

    def __init__(self, spec: str, model: bytes) -> None:
        self.a, self.b = byte_tokens(spec), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.b_labels = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.b_size = len(self.b_labels)
        self.lengths = [pa.array([len(t) for t in labels], pa.int64()) for labels in (self.a.labels, self.b_labels)]
        self.names = [pa.array([str(i) for i in range(len(labels))]) for labels in (self.a.labels, self.b_labels)]
        #: A pair of ids is one number, ``a * b_size + b``.
        self.code = np.dtype("<u4" if len(self.a.labels) * self.b_size <= 2**32 else "<u8")

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.ListArray]:
        """Both sides' ids. Texts that are empty or that a side does not give back byte for byte have none."""
        sides: tuple[list, list] = ([], [])
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            spaced = " " + text
            a = self.a.encode(spaced, special=False)
            whole = text and spaced.encode() == b"".join(map(self.b_labels.__getitem__, b)) == b"".join(map(self.a.labels.__getitem__, a))
            sides[0].append(a if whole else a[:0])
            sides[1].append(b if whole else [])
        return tuple(_lists(np.cumsum([0, *map(len, side)]), pa.array(np.concatenate([np.asarray(x, np.int32) for x in side])))
                     for side in sides)


@functools.lru_cache(maxsize=1)
def tokenizer_pair(spec: str, model: bytes) -> TokenizerPair:
    """One pair of tokenizers for each Python worker."""
    return TokenizerPair(spec, model)


def read_pair(byte_level: str | None = None, pieces: str | None = None) -> tuple[str, bytes]:
    """The content of both tokenizer files; by default those in the folder that TOKENIZER_DIR names."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _lists(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _ends(ids: pa.ListArray, lengths: pa.Array, side: str) -> pa.Table:
    """One row per token: the document it is in and the byte it ends at, as one number, and its id."""
    flat, document = pc.list_flatten(ids), pc.list_parent_indices(ids).cast(pa.int64())
    running = pc.cumulative_sum(lengths.take(flat)).to_numpy()
    before = np.concatenate([[0], running])[ids.offsets.to_numpy()[:-1]]  # bytes of all earlier documents
    end = pc.subtract(pa.array(running), pa.array(before).take(document))
    return pa.table({"at": pc.bit_wise_or(pc.shift_left(document, 32), end), side: flat})


def links(pair: TokenizerPair, a: pa.ListArray, b: pa.ListArray) -> pa.Table:
    """All links of a group of documents in order: ``document``, both ids (``a``, ``b``), and whether both tokens end here."""
    joined = _ends(a, pair.lengths[0], "a").join(_ends(b, pair.lengths[1], "b"), "at", join_type="full outer", use_threads=False)
    joined = joined.take(pc.sort_indices(joined["at"])).combine_chunks()
    both = pc.and_(joined["a"].is_valid(), joined["b"].is_valid())
    # The token that covers a stretch is the next one to end.
    return pa.table({"document": pc.shift_right(joined["at"], 32), "a": pc.fill_null_backward(joined["a"]),
                     "b": pc.fill_null_backward(joined["b"]), "both": both, "a_ends": joined["a"].is_valid(), "b_ends": joined["b"].is_valid()})


def _groups(pair: TokenizerPair, found: pa.Table, documents: int) -> tuple[np.ndarray, list[str]]:
    """For each document the number of groups, and all groups as text: ``a1,a2|b1;a3|b2,b3``."""
    both = found["both"].to_numpy()
    group = np.cumsum(both) - both
    n = int(both.sum())
    sides = []
    for names, side in zip(pair.names, "ab"):
        ends = found[f"{side}_ends"].to_numpy()
        offsets = np.searchsorted(group[ends], np.arange(n + 1))
        sides.append(pc.binary_join(_lists(offsets, names.take(found[side].combine_chunks().filter(pa.array(ends)))), ","))
    texts = pc.binary_join_element_wise(*sides, "|")
    offsets = np.searchsorted(found["document"].to_numpy()[both], np.arange(documents + 1))
    return np.diff(offsets), pc.binary_join(_lists(offsets, texts), ";").to_pylist()


def _add_up(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"])


def align(docs: DataFrame, tokenizers: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, its ``links`` as numbers of id pairs and its
    ``groups`` digest; between them rows that hold a task's count ``n`` of a ``pair`` and no document (``row`` null)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pair", "n"]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, row, counts, ids = tokenizer_pair(*shared.value), TaskContext.get().partitionId() << 36, [], None

        def counted() -> pa.RecordBatch:
            table = _add_up(counts).combine_chunks()
            empty = [pa.nulls(len(table), t) for t in (pa.int64(), ids.type, *[pa.int64()] * 4, pa.string(), pa.binary())]
            return pa.RecordBatch.from_arrays([*empty, *(table[c].combine_chunks() for c in ("pair", "n"))], names)

        for batch in batches:
            ids, start = batch.column("id"), 0
            for texts in text_groups(batch.column("text")):
                a, b = pair.encode(texts)
                found = links(pair, a, b)
                code = found["a"].to_numpy().astype(pair.code) * pair.code.type(pair.b_size) + found["b"].to_numpy().astype(pair.code)
                pairs = pa.table({"pair": pa.array(code.astype(np.int64)), "n": pa.array(np.ones(len(code), np.int64))})
                counts = [_add_up([*counts, _add_up([pairs])])]
                offsets = np.searchsorted(found["document"].to_numpy(), np.arange(len(texts) + 1))
                n_groups, groups = _groups(pair, found, len(texts))
                lengths = [pc.list_value_length(x).cast(pa.int64()) for x in (a, b)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(texts))), ids.slice(start, len(texts)), *lengths, pa.array(n_groups, pa.int64()),
                    pa.array(np.diff(offsets), pa.int64()), pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                    pa.array([code[i:j].tobytes() for i, j in zip(offsets, offsets[1:])], pa.binary()),
                    pa.nulls(len(texts), pa.int64()), pa.nulls(len(texts), pa.int64())], names)
                row, start = row + len(texts), start + len(texts)
                if len(counts[0]) >= HELD_PAIRS:
                    yield counted()
                    counts = []
        if counts:
            yield counted()

    schema = (f"row bigint, id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "links binary, pair bigint, n bigint")
    return map_batches(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), aligned, schema)


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many links hold each pair of ids (``pair``, ``n``), and whether no other A id is linked to its B id more often."""
    counts = aligned.where("pair IS NOT NULL").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair") % b_size))  # at most one row for each A id
    return counts.withColumn("best", F.col("n") == most)


def alignment_statistics(docs: DataFrame, tokenizers: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text",
                         most_pairs: int = 1_000_000) -> DataFrame:
    """How the two tokenizers' tokens line up in every document.

    One row per input row: ``id_col``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (shortest stretches that both sides cut
    out), ``n_links`` (overlaps of an A and a B token), ``n_best`` (links whose pair is the most frequent one of its B id,
    ties included), ``count_sum`` (corpus-wide counts of the pairs, added up over the links) and ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2,b3``). Null and empty texts, and texts that a side does not give back byte for byte, have no tokens:
    zeros and an empty digest. Rows that repeat an id, null too, stay apart. An empty input gives an empty result. Other
    columns are ignored, whatever their names.
    """
    pair = tokenizer_pair(*tokenizers)
    aligned = stored(align(docs, tokenizers, id_col, text_col), "token-links")
    counts = stored(pair_counts(aligned, pair.b_size), "pair-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("n") >= total / most_pairs).toPandas().sort_values("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))
    code = pair.code

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = shared.value
        for batch in batches:
            held = batch.column("links")
            own = pa.array(np.frombuffer(b"".join(held.to_pylist()), code)).dictionary_encode()
            known = own.dictionary.to_numpy().astype(np.int64)
            place = np.minimum(np.searchsorted(pairs, known), max(len(pairs) - 1, 0))
            hit = pairs[place] == known if len(pairs) else np.zeros(len(known), bool)
            link = own.indices.to_numpy()
            offsets = np.concatenate([[0], np.cumsum(pc.binary_length(held).to_numpy())]) // code.itemsize
            sums = [np.diff(np.concatenate([[0], np.cumsum(np.where(hit, v[place], 0)[link] if len(pairs) else 0 * link)])[offsets])
                    for v in (best.astype(np.int64), n)]
            rare = np.flatnonzero(~hit[link])
            rest = _lists(np.searchsorted(rare, offsets), pa.array(known[link[rare]]))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums), rest], [*kept, "n_best", "count_sum", "rare"])

    kept = ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = aligned.where("row IS NOT NULL").select(*kept, "links")
    schema = rows.drop("links").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long"),
                                             "rare": F.array().cast("array<bigint>")}).schema
    found = stored(map_batches(rows, weighed, schema), "weighed-links")
    rest = found.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("best").cast("long")).alias("more_best"), F.sum("n").alias("more"))
    return found.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")
