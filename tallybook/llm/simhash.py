"""Near duplicates by SimHash fingerprints, found with the pigeonring filter.

Each text gets a 64-bit fingerprint from its word shingles. Two fingerprints within ``t`` bits of each other are
linked, and linked fingerprints form groups. Candidates come from the pigeonring principle: with the 64 bits cut
into t + 1 segments in a ring, some segment starts a chain whose first k segments together differ in at most
k * t / (t + 1) bits, for every k. So the first segment is equal and the first two differ in one bit at most, which
is a key to meet by; the longer chains prune what met, and only then is the whole distance checked.

Only distinct fingerprints are compared, and a task reports no more links than it takes to connect them, so large
groups of copies never turn into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, whole_text
from tallybook.operators.graph import linked_components
from tallybook.session import ensure_checkpoint_dir

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if it is set in over half of the hashes of its shingles.

    A text shorter than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = (ends - [len(w) + 1 for w in words]).tolist()
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, stops)), "<u8", len(stops))
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every row."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    slim = docs.select(F.col(id_col).alias("id"), F.encode(whole_text(text_col), "UTF-8").alias("text"))
    return map_batches(slim, hashed, f"id {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def _segments(most_bits: int) -> list[int]:
    """Bit masks of the ring's segments, one more than the bits that may differ."""
    cuts = [64 * k // (most_bits + 1) for k in range(most_bits + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def meeting_keys(prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of fingerprints: (key, fingerprint, raised).

    For every start in the ring the plain key holds the first two segments. Raised keys have one more bit set in
    the second segment: of two fingerprints that differ there in one bit, one's raised key is the other's plain key.
    """
    keys, owners, raised = [], [], []
    ring = _segments(most_bits)
    for start, first in enumerate(ring):
        second = ring[(start + 1) % len(ring)] & ~first
        salt = np.uint64((start * 0x9E3779B97F4A7C15) % 2**64)
        plain = prints & np.uint64(first | second)
        keys.append(plain ^ salt)
        owners.append(prints)
        raised.append(np.zeros(len(prints), bool))
        for bit in (1 << b for b in range(64) if second >> b & 1):
            unset = (prints & np.uint64(bit)) == 0
            keys.append((plain[unset] | np.uint64(bit)) ^ salt)
            owners.append(prints[unset])
            raised.append(np.ones(int(unset.sum()), bool))
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(raised)


def within_ring_budget(differing: np.ndarray, most_bits: int) -> np.ndarray:
    """Whether some chain of segments stays within its proportional budget at every length."""
    ring = _segments(most_bits)
    counts = [np.bitwise_count(differing & np.uint64(m)) for m in ring]
    fits = np.zeros(len(differing), bool)
    for start in range(len(ring)):
        chain, total = np.ones(len(differing), bool), np.zeros(len(differing), np.int64)
        for length in range(1, len(ring) + 1):
            total = total + counts[(start + length - 1) % len(ring)]
            chain &= total * len(ring) <= length * most_bits
        fits |= chain
    return fits


def links(keys: np.ndarray, prints: np.ndarray, raised: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints that share a key, no more than connect them.

    Rows are sorted by key and compared with the row 1, 2, 3, ... places further on while the key lasts.
    """
    order = np.lexsort((raised, keys))
    keys, prints, raised = keys[order], prints[order], raised[order]
    _, node = np.unique(prints, return_inverse=True)
    parent = np.arange(int(node.max()) + 1 if len(node) else 0)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    here, step = np.flatnonzero(~raised), 1  # two raised keys do not make a pair
    while len(here := here[here + step < len(keys)]) and len(here := here[keys[here] == keys[here + step]]):
        there = here + step
        open_pairs = parent[node[here]] != parent[node[there]]
        a, b = here[open_pairs], there[open_pairs]
        differing = prints[a] ^ prints[b]
        near = within_ring_budget(differing, most_bits)
        near &= np.bitwise_count(differing) <= most_bits
        for x, y in zip(a[near], b[near]):
            p, q = parent[node[x]], parent[node[y]]
            while parent[p] != p:
                p = parent[p]
            while parent[q] != q:
                q = parent[q]
            if p != q:
                parent[max(p, q)] = min(p, q)
                found.append((prints[x], prints[y]))
        if near.any():
            while (parent[parent] != parent).any():
                parent = parent[parent]
        step += 1
    pairs = np.array(found, np.uint64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that
    can be reached over links of at most ``most_bits`` differing bits.

    Null and empty texts have fingerprint zero and link like any other. Rows that repeat an id are rows of their
    own with the same id; a null id never names a group unless all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners, raised = meeting_keys(batch.column(0).to_numpy().view(np.uint64), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(owners.view(np.int64)), pa.array(raised)],
                                             ["key", "fingerprint", "raised"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if parts:
            keys, owners, raised = map(np.concatenate, zip(*parts))
            a, b = links(keys.view(np.uint64), owners.view(np.uint64), raised, most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    keys = map_batches(distinct.select("fingerprint"), keyed, "key bigint, fingerprint bigint, raised boolean")
    pairs = keys.repartition("key").mapInArrow(linked, "a bigint, b bigint")
    roots = linked_components(pairs)
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, most_bits: int = 3, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id names their group: one document of each group, with all its columns.

    Rows with a null id have no name to be kept by and stay. Rows that repeat an id stay or go together.
    """
    dropped = near_duplicate_groups(docs, shingle_words, most_bits, id_col, text_col) \
        .where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti")
