"""Continuous spreadsheet ingest: workbooks exported into a folder are loaded as they land.

Each micro-batch ingests its tabs exactly as the batch ingest does and writes their records to a folder of its own in
every table, so the number of files depends on the data and not on the number of workbooks. The records of a tab are
those of the latest batch that brought it: a tab exported again replaces all its earlier records, and a replayed
micro-batch rewrites only its own folders. The tabs of a workbook may come in one file or in a file each, together or
apart; a tab stays as it is until it is exported again. Every ingested tab also gets one marker row in its table
(``_row_idx`` NULL) so that a tab that now yields no records still replaces its old ones; readers skip markers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.operators.sheets import conform_records
from tallybook.plans.ingest import SUMMARY_COLUMNS, ingest_summary, sheet_records
from tallybook.schemas import SHEET_SPECS, TABLE_SCHEMAS
from tallybook.streaming.upsert import BATCH, read_batches, write_batch

ROW = "_row_idx"
#: When a row's file was written, and its path.
EXPORT = "_export"
SUMMARY_SCHEMA = T.StructType([
    T.StructField("target_table", T.StringType()),
    T.StructField("header_row", T.IntegerType()), T.StructField("start_col", T.IntegerType()),
    T.StructField("end_col", T.IntegerType()), T.StructField("records", T.LongType()),
    T.StructField("workbook", T.StringType()), T.StructField("tab", T.StringType()),
])


def _stored(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(ROW, T.IntegerType()),
                                               T.StructField("workbook", T.StringType())])


def _latest(rows: DataFrame, *key: str) -> DataFrame:
    """The rows that the latest batch brought for each key."""
    newest = rows.groupBy(*(F.col(k).alias(f"_{k}") for k in key)).agg(F.max(BATCH).alias("_newest"))
    same = F.col(BATCH) == F.col("_newest")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return rows.join(newest, same, "left_semi")


def _markers(workbooks: DataFrame, schema: T.StructType) -> DataFrame:
    return workbooks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields
                              if f.name not in (ROW, "workbook")], F.lit(None).cast("int").alias(ROW), "workbook")


def newest_exports(rows: DataFrame) -> DataFrame:
    """The rows of every tab's newest file, where several exports of it arrive together.

    Exports of one tab start at the same row. Files that start at different rows are pieces of one export, of which
    the newest alone would lose rows, so they fail, naming the workbook and tab.
    """
    files = rows.groupBy("workbook", "tab", EXPORT).agg(F.min("row_idx").alias("first"))
    pieces = F.raise_error(F.format_string("tab '%s' of workbook '%s' is split over several files", "tab", "workbook"))
    newest = files.groupBy("workbook", "tab").agg(F.max(EXPORT).alias("newest"), F.min("first").alias("lowest"), F.max("first").alias("highest")) \
        .select(F.col("workbook").alias("_workbook"), F.col("tab").alias("_tab"),
                F.when(F.col("lowest") == F.col("highest"), F.col("newest")).otherwise(pieces).alias("_newest"))
    same = F.col("workbook").eqNullSafe(F.col("_workbook")) & F.col("tab").eqNullSafe(F.col("_tab")) & (F.col(EXPORT) == F.col("_newest"))
    return rows.join(newest, same).drop("_workbook", "_tab", "_newest", EXPORT)


class WorkbookTables:
    """The typed tables and ingest summary of continuously exported workbooks, under ``root``.

    Batches are numbered by their stream, so each set of tables belongs to one checkpoint.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        """Folder of one stored table."""
        return os.path.join(self.root, name)

    def ingest(self, batch: DataFrame, batch_id: int) -> None:
        """Ingest the tabs of one batch, replacing everything earlier exports of them loaded. Later batches have greater
        numbers."""
        ranges, records = sheet_records(batch)
        ranges.count()  # validates every tab of the batch before anything is replaced
        for tab, _, table, schema in SHEET_SPECS:
            typed = conform_records(records.where(F.col("tab") == tab), schema,
                                    keep=["workbook", F.col("row_idx").alias(ROW)])
            rows = typed.select(*schema.fieldNames(), ROW, "workbook")
            workbooks = batch.where(F.col("tab") == tab).select("workbook").distinct()
            write_batch(rows.unionByName(_markers(workbooks, _stored(schema))), self.path(table), batch_id)
        write_batch(ingest_summary(ranges, records), self.path("ingest_summary"), batch_id)

    def table(self, name: str) -> DataFrame:
        """A typed table with its declared columns, as one batch ingest of all workbooks writes it."""
        schema = TABLE_SCHEMAS[name]
        return (_latest(read_batches(self.spark, self.path(name), _stored(schema)), "workbook")
                .where(F.col(ROW).isNotNull()).select(*schema.fieldNames()))

    def summary(self) -> DataFrame:
        """One row per workbook and configured tab with its header bounds and record count."""
        return _latest(read_batches(self.spark, self.path("ingest_summary"), SUMMARY_SCHEMA), "workbook", "tab").select(*SUMMARY_COLUMNS)


def start_sheet_stream(spark: SparkSession, source: str, tables: WorkbookTables, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Ingest a folder of exported workbooks (Parquet grids, each tab whole in one file) as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS["sheet_rows"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    written = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    writer = (reader.parquet(source).withColumn(EXPORT, written).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: tables.ingest(newest_exports(df), batch_id)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
