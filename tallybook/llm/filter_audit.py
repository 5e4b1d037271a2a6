"""How filters overlap, and what each one removes in every order they can be applied in.

For every part of the corpus and every filter there is a posting list: the sorted ids of the documents that fail it. The
lists are kept in ranges of ids, so that the lists of a huge part stay short and spread over many tasks. A merge over all
lists of a range gallops: while one list alone has ids below the next id of the others, it leaps over the whole stretch
with doubling steps. It gives the number of documents that fail exactly these filters and no other; unions and
differences of lists are sums of such numbers, and so is everything a filter removes after any others.
"""

from __future__ import annotations

import itertools
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches


def leap(ids: list[int], start: int, limit: int) -> int:
    """The first place from ``start`` whose id is not below ``limit``, found by steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < limit:
        step *= 2
    return bisect_left(ids, limit, start + step // 2, min(start + step, len(ids)))


def merged_sizes(lists: list[list[int]]) -> Counter:
    """How many ids each combination of sorted lists holds that no other list does; bit n stands for list n."""
    sizes: Counter = Counter()
    place = [0] * len(lists)
    heads = {k: ids[0] for k, ids in enumerate(lists) if ids}
    while heads:
        low = min(heads.values())
        holders = [k for k, head in heads.items() if head == low]
        if len(holders) == 1:
            k = holders[0]
            limit = min((head for other, head in heads.items() if other != k), default=lists[k][-1] + 1)
            end = leap(lists[k], place[k], limit)
            sizes[1 << k] += end - place[k]
            place[k] = end
        else:
            sizes[sum(1 << k for k in holders)] += 1
            for k in holders:
                place[k] += 1
        for k in holders:
            if place[k] < len(lists[k]):
                heads[k] = lists[k][place[k]]
            else:
                del heads[k]
    return sizes


def posting_lists(docs: DataFrame, conditions: dict[str, Column], part: Column, id_col: str = "doc_id",
                  ids_per_range: int = 4096) -> DataFrame:
    """One row per part and range of ids: ``part``, ``range``, ``documents`` (their number), and for each condition the
    sorted ids that meet it, as ``lists`` in the order of ``conditions``.

    Ids are integers. Rows that repeat an id in a part are one document, which meets what any of them meets; rows
    without an id are one document of each part. A null condition is not met.
    """
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(0))
    keyed = docs.select(part.alias("part"), F.floor(F.col(id_col) / ids_per_range).alias("range"), number.alias("id"),
                        *(c.alias(f"c{k}") for k, c in enumerate(conditions.values())))
    lists = [F.sort_array(F.collect_set(F.when(F.col(f"c{k}"), F.col("id")))) for k in range(len(conditions))]
    return keyed.groupBy("part", "range").agg(F.size(F.collect_set("id")).alias("documents"), F.array(*lists).alias("lists"))


def overlaps(lists: DataFrame) -> DataFrame:
    """Documents by part and by exactly which conditions they meet (``met``, bit n for condition n)."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, documents, ids in zip(*(batch.column(c) for c in ("part", "documents", "lists"))):
                sizes = merged_sizes(ids.as_py())
                sizes[0] = documents.as_py() - sum(sizes.values())
                rows += [(part.as_py(), met, n) for met, n in sizes.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))],
                                                 ["part", "met", "n"])

    sizes = map_batches(lists.select("part", "documents", "lists"), merged, "part string, met bigint, n bigint")
    return sizes.groupBy("part", "met").agg(F.sum("n").alias("n"))


def audit_filters(docs: DataFrame, filters: dict[str, Column], marks: dict[str, Column], part: Column, id_col: str = "doc_id",
                  ids_per_range: int = 4096) -> DataFrame:
    """What every filter removes at every step of every order of the filters, for each part of the corpus.

    ``filters`` are conditions under which a document fails. One row per ``part``, ``filter_order`` (names joined) and
    ``step`` (from 1), zeros included, with counts of documents: ``kept`` after this step, ``removed`` here, ``redundant``
    (fail this filter but were removed earlier), ``unique_fails`` (fail no other filter), ``<mark>_lost`` (removed here and
    marked) and ``shapley`` (removed by this filter, over all orders). An empty input gives an empty result. See
    :func:`posting_lists` for ids that repeat or are null.
    """
    size, every = len(filters), (1 << len(filters)) - 1
    found = overlaps(posting_lists(docs, filters | marks, part, id_col, ids_per_range))
    sizes = found.groupBy("part").agg(F.collect_list(F.struct("met", "n")).alias("sizes"))  # a row for each combination at most
    steps = [{"filter_order": "".join(names), "step": k + 1, "own": 1 << order[k], "before": sum(1 << f for f in order[:k])}
             for order in itertools.permutations(range(size)) for names in [[list(filters)[f] for f in order]] for k in range(size)]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: bigint, before: bigint>>")
    rows = sizes.select("part", "sizes", F.inline(table))
    orders = len(steps) // size if size else 0

    def total(condition, share=lambda met: F.lit(1)) -> Column:
        return F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + F.when(condition(x["met"]), x["n"] * share(x["met"])).otherwise(0))

    def fails(met: Column, which: str) -> Column:
        return met.bitwiseAND(F.col(which)) != 0

    def removed(met: Column) -> Column:
        return fails(met, "own") & ~fails(met, "before")

    lost = {f"{name}_lost": total(lambda met, bit=1 << size + k: removed(met) & (met.bitwiseAND(F.lit(bit)) != 0)) for k, name in enumerate(marks)}
    return rows.select(
        "part", "filter_order", "step", total(lambda met: ~fails(met, "own") & ~fails(met, "before")).alias("kept"),
        total(removed).alias("removed"), total(lambda met: fails(met, "own") & fails(met, "before")).alias("redundant"),
        total(lambda met: met.bitwiseAND(F.lit(every)) == F.col("own")).alias("unique_fails"),
        *(c.alias(name) for name, c in lost.items()),
        # Of the filters that a document fails, each comes first in equally many orders.
        total(lambda met: fails(met, "own"), lambda met: (orders / F.bit_count(met.bitwiseAND(F.lit(every)))).cast("long")).alias("shapley"))


def later_copies(docs: DataFrame, digest_col: str, id_col: str = "doc_id", copy_col: str = "is_copy") -> DataFrame:
    """Adds ``copy_col``: whether a smaller id has the same digest. A null id comes after all others; a null digest
    equals no other. Rows look up whether they are the first of their digest by digest and id, so that very many
    copies of one text meet in no single task."""
    first = docs.groupBy(F.col(digest_col).alias("_digest")).agg(F.min(id_col).alias("_first"))
    is_first = (F.col(digest_col) == F.col("_digest")) & F.col(id_col).eqNullSafe(F.col("_first"))
    joined = docs.join(first, is_first, "left")
    return joined.withColumn(copy_col, F.col("_digest").isNull() & F.col(digest_col).isNotNull()).drop("_digest", "_first")
