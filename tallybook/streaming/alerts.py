"""Alerts for contracts whose monthly allowance is used up, from a stream of task versions.

A task counts from the moment one of its versions is billable until the next version replaces it, so the hours used of an
allowance are known for every moment, and an alert carries the first moment at which they passed it. Versions may arrive in
any order and more than once. Each micro-batch stores its versions and works out anew the account months that its tasks ever
touched, from all their stored versions; what the latest batch says about an account month holds. A batch replayed after a
stop overwrites its own results, so no alert is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.functions.tasks import truncate_to_month
from tallybook.operators.tasks import after_cutoff, attach_category, keep_billable_done
from tallybook.plans.delivery import keep_billable
from tallybook.plans.orders import ORDERS_MONTHLY_WITH_FORM_SQL, orders_monthly
from tallybook.schemas import DEFAULT_CUTOFF, HOURS, SUM_HOURS, TASK_SCHEMA
from tallybook.sources.tables import Tables
from tallybook.streaming.upsert import BATCH, read_batches, write_batch

VERSION_COLUMNS = ["id", "account_id", "project_id", "task_type_id", "approved_at", "is_approved", "is_billable", "is_done", "hours", "updated_at"]
CONTRACT = ["account_id", "order_form_id", "month", "order_type", "hours_included_monthly"]
ALERT_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("order_form_id", T.LongType()), T.StructField("month", T.DateType()),
    T.StructField("order_type", T.StringType()), T.StructField("hours_included_monthly", HOURS),
    T.StructField("alerted_at", T.TimestampNTZType()), T.StructField("used_hours", SUM_HOURS),
])
MONTH_SCHEMA = T.StructType([T.StructField("account_id", T.LongType()), T.StructField("month", T.DateType())])


def allowances(t: Tables) -> DataFrame:
    """Contracted months with an allowance, each once."""
    return orders_monthly(t.sheets_order_forms, with_form_id=True).withColumnRenamed("order_month", "month").select(*CONTRACT) \
        .where("hours_included_monthly > 0").distinct()


def used_hours(versions: DataFrame, t: Tables) -> DataFrame:
    """The hours used per ``account_id``, ``month`` and lower-cased ``type`` after every change (``at``, ``used_hours``).

    Running sums are taken over days and then within each day, so the months of a large account stay short to sort.
    """
    spans = versions.dropDuplicates(["id", "updated_at"]).withColumn("_next", F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at")))
    counted = keep_billable(keep_billable_done(spans.where(after_cutoff(DEFAULT_CUTOFF))), t)
    work = attach_category(counted, t.task_type_categories).where("task_type_category IS NOT NULL")
    hours = F.coalesce("hours", F.lit(0).cast(HOURS))
    changes = work.select("account_id", truncate_to_month(F.col("approved_at")).alias("month"), F.lower("task_type_category").alias("type"), F.inline(F.array(
        F.struct(F.col("updated_at").alias("at"), hours.alias("change")), F.struct(F.col("_next").alias("at"), (-hours).cast(HOURS).alias("change")))))
    group = ["account_id", "month", "type"]
    moments = changes.where("at IS NOT NULL").groupBy(*group, "at").agg(F.sum("change").alias("change")).withColumn("day", F.col("at").cast("date"))
    earlier = Window.partitionBy(*group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(*group, "day").agg(F.sum("change").alias("_day")).withColumn("_earlier", F.coalesce(F.sum("_day").over(earlier), F.lit(0)))
    in_day = Window.partitionBy(*group, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return moments.withColumn("_until", F.sum("change").over(in_day)).join(days.drop("_day"), [*group, "day"]).select(
        *group, "at", (F.col("_earlier") + F.col("_until")).cast(SUM_HOURS).alias("used_hours"))


def overage_alerts(versions: DataFrame, t: Tables) -> DataFrame:
    """One row per contracted month whose allowance was ever passed, with the first moment and the hours used then."""
    used = used_hours(versions, t).select(F.col("account_id").alias("_account"), F.col("month").alias("_month"), "type", "at", "used_hours")
    passed = ((F.col("account_id") == F.col("_account")) & (F.col("month") == F.col("_month")) & (F.lower("order_type") == F.col("type"))
              & (F.col("used_hours") > F.col("hours_included_monthly")))
    return allowances(t).join(used, passed).groupBy(*CONTRACT).agg(F.min(F.struct("at", "used_hours")).alias("first")).select(
        *CONTRACT, F.col("first.at").alias("alerted_at"), F.col("first.used_hours").alias("used_hours"))


class OverageAlerts:
    """Stored task versions, and the alerts each batch worked out, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, t: Tables):
        self.spark, self.t = spark, t
        self.versions_path, self.months_path, self.alerts_path = (os.path.join(root, name) for name in ("versions", "months", "alerts"))
        self.schema = T.StructType([TASK_SCHEMA[c] for c in VERSION_COLUMNS])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of task versions; later batches have greater numbers."""
        write_batch(batch.select(*VERSION_COLUMNS).dropDuplicates(["id", "updated_at"]), self.versions_path, batch_id)
        stored = read_batches(self.spark, self.versions_path, self.schema).where(F.col(BATCH) <= batch_id)
        month = truncate_to_month(F.col("approved_at")).alias("month")
        arrived = stored.where(F.col(BATCH) == batch_id).select("id").distinct()
        months = stored.where("approved_at IS NOT NULL").join(arrived, "id", "left_semi").select("account_id", month).distinct()
        write_batch(months, self.months_path, batch_id)
        touched = read_batches(self.spark, self.months_path, MONTH_SCHEMA).where(F.col(BATCH) == batch_id).drop(BATCH)
        tasks = stored.select("id", "account_id", month).join(touched, ["account_id", "month"], "left_semi").select("id").distinct()
        alerts = overage_alerts(stored.drop(BATCH).join(tasks, "id", "left_semi"), self.t)
        write_batch(alerts.join(touched, ["account_id", "month"], "left_semi").select(*ALERT_SCHEMA.fieldNames()), self.alerts_path, batch_id)

    def read(self) -> DataFrame:
        """The alerts as of the last batch."""
        latest = read_batches(self.spark, self.months_path, MONTH_SCHEMA).groupBy("account_id", "month").agg(F.max(BATCH).alias(BATCH))
        return read_batches(self.spark, self.alerts_path, ALERT_SCHEMA).join(latest, ["account_id", "month", BATCH], "left_semi").drop(BATCH)


def start_alert_stream(spark: SparkSession, source: str, alerts: OverageAlerts, checkpoint: str, files_per_batch: int | None = None,
                       available_now: bool = True):
    """Start alerting over a folder of task-version Parquet files."""
    reader = spark.readStream.schema(TASK_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.option("checkpointLocation", checkpoint).foreachBatch(alerts.apply)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Reference SQL (DuckDB dialect): the hours known at every moment at which a version of the month's tasks appeared.
OVERAGE_ALERTS_SQL = f"""
WITH versions AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS replaced_at
    FROM (SELECT DISTINCT ON (id, updated_at) * FROM project_tasks) v
),
billed AS (
    SELECT account_id, date_trunc('month', approved_at)::DATE AS month, lower(title) AS type, coalesce(hours, 0) AS hours, v.updated_at, replaced_at
    FROM (SELECT * EXCLUDE (title) FROM versions) v JOIN task_types ON task_types.id = task_type_id
    JOIN task_type_categories c ON c.id = task_type_category_id
    WHERE account_id IN (SELECT id FROM accounts) AND task_type_category_id NOT IN (5, 9, 15)
      AND (project_id IS NULL OR project_id IN (SELECT id FROM projects WHERE managed_by_user = 0))
      AND approved_at IS NOT NULL AND (approved_at >= TIMESTAMP '2024-01-01 00:00:00' OR is_approved = 0) AND is_billable = 1 AND is_done = 1
),
moments AS (
    SELECT account_id, month, type, updated_at AS moment FROM billed UNION SELECT account_id, month, type, replaced_at FROM billed WHERE replaced_at IS NOT NULL
),
used AS (
    SELECT account_id, month, type, moment, sum(hours) AS used_hours FROM moments JOIN billed USING (account_id, month, type)
    WHERE updated_at <= moment AND (replaced_at IS NULL OR replaced_at > moment) GROUP BY ALL
),
contracts AS (
    SELECT DISTINCT account_id, order_form_id, order_month AS month, order_type, hours_included_monthly
    FROM ({ORDERS_MONTHLY_WITH_FORM_SQL}) s WHERE hours_included_monthly > 0
)
SELECT c.account_id, order_form_id, c.month, order_type, hours_included_monthly, min(moment) AS alerted_at,
       arg_min(used_hours, moment)::DECIMAL(18,2) AS used_hours
FROM contracts c JOIN used ON used.account_id = c.account_id AND used.month = c.month AND type = lower(order_type)
WHERE used_hours > hours_included_monthly GROUP BY c.account_id, order_form_id, c.month, order_type, hours_included_monthly
"""
