"""Exact duplicates by sorting content.

Texts are compared after every run of ASCII white space became one space. Sampled splitters range-partition
the rows by leading bytes, fingerprint and id; each partition is sorted externally, so equal texts lie next to
each other, and neighbours are compared in full. The id is part of the splitters, so a text with very many
copies spreads over several partitions; only the runs at partition edges are then matched up, by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import map_batches, single_spaced, whole_text
from tallybook.session import ensure_checkpoint_dir

#: Leading bytes used in splitters: they bound what the planner samples from long texts.
SPLITTER_BYTES = 32


class _Runs:
    """Collects output rows of finished runs of equal texts."""

    def __init__(self, id_type: pa.DataType) -> None:
        self.schema = pa.schema([("id", id_type), ("keep_id", id_type), ("group_size", pa.int64()), ("head", pa.bool_()),
                                 ("text_sha256", pa.string()), ("run", pa.string()), ("edge_text", pa.string())])
        self.rows: list[list] = [[] for _ in self.schema]

    def add(self, ids: list, text: str, run: str | None) -> None:
        n, sha = len(ids), hashlib.sha256(text.encode()).hexdigest()
        columns = (ids, [ids[0]] * n, [n] * n, [True] + [False] * (n - 1), [sha] * n, [run] * n,
                   [text if run else None] + [None] * (n - 1))
        for held, new in zip(self.rows, columns):
            held.extend(new)

    def take(self) -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(self.rows, self.schema)], schema=self.schema)
        self.rows = [[] for _ in self.schema]
        return batch


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in one sorted partition. Runs that share the fingerprint of the partition's
    first or last row may go on in another partition; they carry a run name, and their text once."""
    part = TaskContext.get().partitionId()
    out, first_key, key, count = None, None, None, 0
    held: list[tuple[list, str]] = []  # runs with the current fingerprint
    for batch in batches:
        if not batch.num_rows:
            continue
        out = out or _Runs(batch.schema.field("id").type)
        texts, ids, keys = batch.column("norm"), batch.column("id"), batch.column("fingerprint")
        n = batch.num_rows
        changed = pc.not_equal(texts.slice(1), texts.slice(0, n - 1)).to_numpy(zero_copy_only=False).nonzero()[0] + 1
        bounds = [0, *changed.tolist(), n]
        for a, b in zip(bounds, bounds[1:]):
            now, text, here = keys[a].as_py(), texts[a].as_py(), ids.slice(a, b - a).to_pylist()
            if now != key:
                for run_ids, run_text in held:
                    count += 1
                    out.add(run_ids, run_text, f"{part}-{count}" if key == first_key else None)
                held, key = [], now
                first_key = now if first_key is None else first_key
            if held and held[-1][1] == text:
                held[-1][0].extend(here)
            else:
                held.append((here, text))
        if len(out.rows[0]) >= 10_000:
            yield out.take()
    if out:
        for run_ids, run_text in held:
            count += 1
            out.add(run_ids, run_text, f"{part}-{count}")
        yield out.take()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of rows with equal texts the one with the smallest id stays; a null id comes last, and of rows that repeat
    that smallest id exactly one is kept. Null text equals empty text. An empty input gives an empty result.
    Other columns are ignored, whatever their names.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(F.col(id_col).alias("id"), single_spaced(whole_text(text_col)).alias("norm"))
    keyed = keyed.select("id", "norm", F.substring(F.encode("norm", "UTF-8"), 1, SPLITTER_BYTES).alias("lead"),
                         F.xxhash64("norm").alias("fingerprint"))
    by_id = F.col("id").asc_nulls_last()
    ordered = (keyed.repartitionByRange("lead", "fingerprint", by_id)
               .sortWithinPartitions("lead", "fingerprint", "norm", by_id).select("id", "norm", "fingerprint"))
    ensure_checkpoint_dir(docs.sparkSession)
    rows = map_batches(ordered, _mark_runs, f"id {id_type}, keep_id {id_type}, group_size bigint, head boolean, "
                                            "text_sha256 string, run string, edge_text string").checkpoint()
    inner = rows.where("run is null").select("id", "keep_id", "group_size", F.col("head").alias("kept"), "text_sha256")
    heads = rows.where("edge_text is not null")
    first = F.min(F.struct(F.col("keep_id").isNull().alias("none"), "keep_id", "run"))
    joined = heads.groupBy("edge_text").agg(first.alias("first"), F.sum("group_size").alias("size"))
    edges = heads.select("run", "edge_text").join(joined, "edge_text").select("run", "first", "size")
    outer = rows.where("run is not null").drop("keep_id", "group_size").join(edges, "run").select(
        "id", F.col("first.keep_id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("head") & (F.col("run") == F.col("first.run"))).alias("kept"), "text_sha256")
    return inner.unionByName(outer).withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns.

    Rows that repeat an id and a text count as one document and leave one row.
    """
    key = "_document_key"
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(
        F.concat_ws("|", F.col(id_col).cast("string"), "text_sha256").alias(key))
    content = F.sha2(single_spaced(whole_text(text_col)), 256)
    keyed = docs.withColumn(key, F.concat_ws("|", F.col(id_col).cast("string"), content))
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).drop(key)
