"""Publishing the billing report and restating it when late task versions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators.tasks import account_filter, after_cutoff, attach_category, keep_billable_done
from tallybook.plans.billing import BILLING_REPORT_SQL, REPORT_COLUMNS, billing_report_from
from tallybook.plans.delivery import TASK_COLUMNS, attach_people, delivered_monthly, keep_billable
from tallybook.plans.orders import orders_monthly
from tallybook.schemas import DEFAULT_ACCOUNTS, DEFAULT_CUTOFF, REVENUE, SUM_HOURS
from tallybook.session import ensure_checkpoint_dir
from tallybook.sources.tables import Tables


def publish_report(report: DataFrame, path: str) -> None:
    """Write the report partitioned by month, replacing exactly the months it contains.

    Dynamic partition overwrite stages the new files and swaps each month in when the job
    commits, so a run that stops part-way leaves the previous months intact and a rerun
    rewrites them whole: no month is left partial or doubled.
    """
    (report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month")
     .parquet(path))


def read_published(spark: SparkSession, path: str, schema) -> DataFrame:
    """The published report as one table across all its month partitions."""
    return spark.read.schema(schema).parquet(path).select(*REPORT_COLUMNS)


RESTATED_SUMS = ["hours_delivered", "tasks_delivered", "included_hours_billed", "overage_hours_billed",
                 "included_revenue", "overage_revenue"]


def _group_sums(report: DataFrame, suffix: str) -> DataFrame:
    return report.groupBy("account_id", "month", F.lower("task_type").alias("task_type")).agg(
        *[F.sum(c).alias(f"{c}{suffix}") for c in RESTATED_SUMS])


def delivered_at_both_times(t: Tables, as_of: str) -> DataFrame:
    """Monthly delivered work of the billed accounts twice: ``known`` as ``before``, from the versions updated before
    ``as_of``, and as ``now``, from all.

    A version that was the latest at both times goes through the joins once and is counted for both at the end.
    """
    versions = t.project_tasks.select(*TASK_COLUMNS, "updated_at")
    early = F.col("updated_at") < F.lit(as_of).cast("timestamp_ntz")
    newest = versions.groupBy(F.col("id").alias("_id")).agg(
        F.max("updated_at").alias("_now"), F.max(F.when(early, F.col("updated_at"))).alias("_before"))
    billed = versions.where(account_filter(DEFAULT_ACCOUNTS) & after_cutoff(DEFAULT_CUTOFF)).dropDuplicates(["id", "updated_at"])
    times = F.array_compact(F.array(*[F.when(F.col("updated_at") == F.col(f"_{k}"), F.lit(k)) for k in ("before", "now")]))
    tasks = keep_billable_done(billed).join(newest, F.col("id") == F.col("_id")).withColumn("_times", times).where(F.size("_times") > 0)
    work = attach_people(attach_category(keep_billable(tasks.drop("_id", "_now", "_before"), t), t.task_type_categories), t)
    return delivered_monthly(work.withColumn("known", F.explode("_times")).withColumnRenamed("id", "task_id"), "task_type_category", "known")


def billing_restatement(t: Tables, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    """Per account, month and lower-cased work type, how the report changes between what was
    known before ``as_of`` (task versions updated earlier) and everything known now. Groups
    whose sums are all equal are left out; a missing side counts as zero."""
    ensure_checkpoint_dir(t.project_tasks.sparkSession)
    delivered, ordered = delivered_at_both_times(t, as_of).checkpoint(), orders_monthly(t.sheets_order_forms)
    before, after = (_group_sums(billing_report_from(ordered, delivered.where(F.col("known") == k)), suffix)
                     for k, suffix in (("before", "_a"), ("now", "_b")))
    keys = ["account_id", "month", "task_type"]
    j = before.join(after, [before[k].eqNullSafe(after[k]) for k in keys], "full")
    j = j.select(*[F.coalesce(before[k], after[k]).alias(k) for k in keys],
                 *[F.coalesce(F.col(f"{c}_a"), F.lit(0)).alias(f"{c}_a") for c in RESTATED_SUMS],
                 *[F.coalesce(F.col(f"{c}_b"), F.lit(0)).alias(f"{c}_b") for c in RESTATED_SUMS])
    differs = None
    for c in RESTATED_SUMS:
        d = F.col(f"{c}_a") != F.col(f"{c}_b")
        differs = d if differs is None else (differs | d)
    return j.where(differs).select(
        *keys,
        F.col("hours_delivered_a").cast(SUM_HOURS).alias("hours_delivered_before"),
        F.col("hours_delivered_b").cast(SUM_HOURS).alias("hours_delivered_after"),
        (F.col("hours_delivered_b") - F.col("hours_delivered_a")).cast(SUM_HOURS).alias("hours_delivered_change"),
        (F.col("included_revenue_b") - F.col("included_revenue_a")).cast(REVENUE).alias("included_revenue_change"),
        (F.col("overage_revenue_b") - F.col("overage_revenue_a")).cast(REVENUE).alias("overage_revenue_change"),
    )


# Reference SQL (DuckDB dialect). The published table holds exactly one report.
PUBLISHED_REPORT_SQL = BILLING_REPORT_SQL

_KNOWN_BEFORE = BILLING_REPORT_SQL.replace(
    "FROM project_tasks\n",
    "FROM (SELECT * FROM project_tasks WHERE updated_at < TIMESTAMP '2025-07-01 00:00:00') project_tasks\n")

_SUMS = """
SELECT account_id, month, lower(task_type) AS task_type, SUM(hours_delivered) AS hd, SUM(tasks_delivered) AS td,
       SUM(included_hours_billed) AS ih, SUM(overage_hours_billed) AS oh, SUM(included_revenue) AS ir,
       SUM(overage_revenue) AS orv
FROM ({report}) r GROUP BY 1, 2, 3
"""

BILLING_RESTATEMENT_SQL = f"""
WITH a AS ({_SUMS.format(report=_KNOWN_BEFORE)}), b AS ({_SUMS.format(report=BILLING_REPORT_SQL)}),
j AS (
    SELECT COALESCE(a.account_id, b.account_id) AS account_id, COALESCE(a.month, b.month) AS month,
           COALESCE(a.task_type, b.task_type) AS task_type,
           COALESCE(a.hd, 0) AS hd_a, COALESCE(b.hd, 0) AS hd_b, COALESCE(a.td, 0) AS td_a, COALESCE(b.td, 0) AS td_b,
           COALESCE(a.ih, 0) AS ih_a, COALESCE(b.ih, 0) AS ih_b, COALESCE(a.oh, 0) AS oh_a, COALESCE(b.oh, 0) AS oh_b,
           COALESCE(a.ir, 0) AS ir_a, COALESCE(b.ir, 0) AS ir_b, COALESCE(a.orv, 0) AS or_a, COALESCE(b.orv, 0) AS or_b
    FROM a FULL OUTER JOIN b
      ON a.account_id = b.account_id AND a.month = b.month AND a.task_type IS NOT DISTINCT FROM b.task_type
)
SELECT account_id, month, task_type,
       CAST(hd_a AS DECIMAL(18,2)) AS hours_delivered_before, CAST(hd_b AS DECIMAL(18,2)) AS hours_delivered_after,
       CAST(hd_b - hd_a AS DECIMAL(18,2)) AS hours_delivered_change,
       CAST(ir_b - ir_a AS DECIMAL(28,4)) AS included_revenue_change,
       CAST(or_b - or_a AS DECIMAL(28,4)) AS overage_revenue_change
FROM j
WHERE hd_a <> hd_b OR td_a <> td_b OR ih_a <> ih_b OR oh_a <> oh_b OR ir_a <> ir_b OR or_a <> or_b
"""
