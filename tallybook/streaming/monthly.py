"""Running monthly delivered hours and task counts from a stream of task versions.

Task versions may arrive in any order; a later version of a task (greater ``updated_at``) supersedes earlier ones
whenever it arrives, and exact copies count once. Each micro-batch is reduced to its newest contribution per task
(account, approval month, category, hours in cents, and whether it counts at all) and compared with the contributions
of earlier batches: a newer version yields minus the old contribution and plus the new one. The summed changes are
stored under the batch's number, and the totals are the sum over all batches. A batch replayed after a stop sees the
same earlier batches and overwrites its own changes: nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions.tasks import epoch_micros, truncate_to_month
from tallybook.operators.versions import latest_versions
from tallybook.schemas import EXCLUDED_CATEGORIES, SUM_HOURS, TASK_SCHEMA
from tallybook.streaming.upsert import BATCH, KeyedTable, read_batches, write_batch

GROUP = ["account_id", "month_day", "task_type_category"]

CONTRIBUTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("version", T.LongType()),
    T.StructField("counted", T.BooleanType()), T.StructField("account_id", T.LongType()),
    T.StructField("month_day", T.IntegerType()), T.StructField("task_type_category", T.StringType()),
    T.StructField("cents", T.LongType()),
])

TOTALS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("month_day", T.IntegerType()),
    T.StructField("task_type_category", T.StringType()), T.StructField("tasks", T.LongType()),
    T.StructField("cents", T.LongType()), T.StructField("hours_n", T.LongType()),
])


def task_contributions(versions: DataFrame, task_types: DataFrame, categories: DataFrame,
                       excluded: Iterable[int] = EXCLUDED_CATEGORIES) -> DataFrame:
    """Per task version: its version number and, when it counts, its group and hours in cents."""
    types = task_types.select(F.col("id").alias("_type_id"), "task_type_category_id")
    cats = categories.select(F.col("id").alias("_cat_id"), F.col("title").alias("task_type_category"))
    v = (versions.join(types, F.col("task_type_id") == F.col("_type_id"), "left")
         .join(cats, F.col("task_type_category_id") == F.col("_cat_id"), "left"))
    counted = (F.col("approved_at").isNotNull() & (F.col("is_billable") == 1) & (F.col("is_done") == 1)
               & F.col("_type_id").isNotNull() & F.col("task_type_category_id").isNotNull()
               & ~F.col("task_type_category_id").isin(list(excluded)))
    return v.select(
        "id",
        epoch_micros(F.col("updated_at")).alias("version"),
        F.coalesce(counted, F.lit(False)).alias("counted"),
        "account_id",
        F.unix_date(truncate_to_month(F.col("approved_at"))).alias("month_day"),
        "task_type_category",
        (F.col("hours") * 100).cast("bigint").alias("cents"),
    )


def _signed(c: DataFrame, sign: int) -> DataFrame:
    return c.where(F.col("counted")).select(
        *GROUP, F.lit(sign).cast("bigint").alias("tasks"), (F.coalesce("cents", F.lit(0)) * sign).alias("cents"),
        F.when(F.col("cents").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("hours_n"))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("tasks", "cents", "hours_n")])


class MonthlyTotals:
    """Task contributions and their changes to the group totals, batch by batch, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.changes_path = spark, os.path.join(root, "changes")
        self.tasks = KeyedTable(spark, os.path.join(root, "tasks"), CONTRIBUTION_SCHEMA, key="id", version="version")

    def apply(self, contributions: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch of task contributions into the totals; later batches have greater numbers."""
        new = self.tasks.merge(contributions, batch_id)
        earlier = self.tasks.versions().where(F.col(BATCH) < batch_id).drop(BATCH)
        old = latest_versions(earlier.join(new.select("id"), "id", "left_semi"), "id", "version")
        pair = new.alias("n").join(old.alias("o"), "id", "left")
        newer = F.col("o.version").isNull() | (F.col("n.version") > F.col("o.version"))
        names = [c for c in CONTRIBUTION_SCHEMA.fieldNames() if c != "id"]
        plus = pair.where(newer).select(*[F.col(f"n.{c}").alias(c) for c in names])
        minus = pair.where(newer & F.col("o.version").isNotNull()).select(*[F.col(f"o.{c}").alias(c) for c in names])
        write_batch(_summed(_signed(plus, 1).unionByName(_signed(minus, -1))), self.changes_path, batch_id)

    def read(self) -> DataFrame:
        """The totals over all batches."""
        s = _summed(read_batches(self.spark, self.changes_path, TOTALS_SCHEMA)).where(F.col("tasks") != 0)
        return s.select(
            "account_id", F.date_from_unix_date("month_day").alias("delivered_month"), "task_type_category",
            F.col("tasks").alias("tasks_delivered"),
            F.when(F.col("hours_n") > 0, (F.col("cents") / 100).cast(SUM_HOURS)).alias("delivered_hours"))


def start_monthly_stream(spark: SparkSession, source: str, totals: MonthlyTotals, checkpoint: str,
                         task_types: DataFrame, categories: DataFrame, files_per_batch: int | None = None,
                         available_now: bool = True):
    """Start the streaming rollup over a folder of task-version Parquet files."""
    reader = spark.readStream.schema(TASK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    contributions = task_contributions(reader.parquet(source), task_types, categories)
    writer = (contributions.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(totals.apply))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
