"""Shared text expressions and Arrow batch helpers of the training-text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybook.session import fresh_path

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows and bytes per Arrow batch, so that a batch of long texts stays small in a Python worker.
BATCH_ROWS, BATCH_BYTES = 1000, 8 << 20


def whole_text(col: str | Column) -> Column:
    """The text itself, null read as empty."""
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(""))


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space replaced by one space."""
    spaces = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.when(F.contains(spaces, F.lit("  ")), F.regexp_replace(spaces, " {2,}", " ")).otherwise(spaces)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def keep_freed_memory() -> None:
    """Lets this worker use freed arrays of up to 32 MB again, where the C library can be told so; asking the system
    for fresh pages would take longer than the work done on them."""
    tune = getattr(ctypes.CDLL(None), "mallopt", None)
    if tune:
        tune(-3, 32 << 20)  # M_MMAP_THRESHOLD
        tune(-1, 1 << 27)  # M_TRIM_THRESHOLD


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches small enough for long texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        yield from task(batches)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def text_groups(column: pa.Array, characters: int = 250_000) -> Iterator[list[str]]:
    """The texts of a column, null as empty, in groups of about so many characters: arrays over a group stay small
    enough for memory to be used again instead of being asked for anew."""
    group, size = [], 0
    for value in column:
        text = value.as_py() or ""
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared working folder, and read back: later jobs neither compute it
    again nor depend on the executors that did. The folder stays for as long as the result may be read."""
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
