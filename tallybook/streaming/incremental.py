"""The delivered-work fact kept current as task versions arrive, recomputing only changed tasks.

Applying a batch stores its task versions (``KeyedTable``), recomputes the fact rows of just the tasks it touched from
their latest versions and the fixed dimension tables, and stores those rows under the batch's number. Readers take each
task's rows from the last batch that touched it. A batch applied again after a stop overwrites only its own rows:
nothing is lost or doubled.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.plans.delivery import DELIVERED_WORK_COLUMNS, delivered_work
from tallybook.schemas import DEFAULT_ACCOUNTS, DEFAULT_CUTOFF, EXCLUDED_CATEGORIES, TASK_SCHEMA
from tallybook.sources.tables import Tables
from tallybook.streaming.upsert import BATCH, KeyedTable, read_batches, write_batch

#: True in fact rows; NULL in the row that a task leaves when it is no longer part of the fact.
DELIVERED = "_delivered"


class DeliveredWorkFact:
    """The delivered-work fact under ``root``, kept current batch by batch (see the module notes)."""

    def __init__(self, spark: SparkSession, root: str, dims: Tables,
                 account_ids: Iterable[int] | None = DEFAULT_ACCOUNTS, cutoff: str = DEFAULT_CUTOFF,
                 excluded: Iterable[int] = EXCLUDED_CATEGORIES):
        self.spark, self.dims = spark, dims
        self.params = (account_ids, cutoff, excluded)
        self.tasks = KeyedTable(spark, os.path.join(root, "tasks"), TASK_SCHEMA)
        self.fact_path = os.path.join(root, "fact")

    def _fact(self, versions: DataFrame) -> DataFrame:
        return delivered_work(self.dims.with_tables(project_tasks=versions), *self.params)

    def read(self) -> DataFrame:
        """The maintained fact, as ``delivered_work`` would compute it now."""
        schema = self._fact(self.spark.createDataFrame([], TASK_SCHEMA)).schema
        rows = read_batches(self.spark, self.fact_path, T.StructType([*schema.fields, T.StructField(DELIVERED, T.BooleanType())]))
        last = F.max(BATCH).over(Window.partitionBy("task_id"))
        return rows.withColumn("_last", last).where((F.col(BATCH) == F.col("_last")) & F.col(DELIVERED)).select(
            *DELIVERED_WORK_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Bring the fact up to date with one batch of task versions; later batches have greater numbers."""
        changed = self.tasks.merge(batch, batch_id).select("id")
        fact = self._fact(self.tasks.versions().drop(BATCH).join(changed, "id", "left_semi"))
        rows = changed.withColumnRenamed("id", "task_id").join(fact.withColumn(DELIVERED, F.lit(True)), "task_id", "left")
        write_batch(rows, self.fact_path, batch_id)


def apply_stream(spark: SparkSession, source: str, fact: DeliveredWorkFact, checkpoint: str,
                 files_per_batch: int | None = None):
    """Run the maintenance as a Structured Streaming job over a folder of arriving Parquet batches.

    The checkpoint records which files each micro-batch took; after a stop the query resumes
    after the last committed micro-batch and replays an interrupted one, which ``apply`` makes safe.
    """
    reader = spark.readStream.schema(TASK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(fact.apply).trigger(availableNow=True).start())
