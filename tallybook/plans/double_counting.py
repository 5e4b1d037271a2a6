"""Finding what is counted twice: bills inflated by repeated rows, and working time that was booked twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.tasks import epoch_micros, truncate_to_month
from tallybook.operators.tasks import keep_billable_done
from tallybook.operators.versions import current_tasks
from tallybook.plans.billing import billing_report_from
from tallybook.plans.delivery import delivered_work
from tallybook.plans.orders import orders_monthly, orders_monthly_once
from tallybook.schemas import REVENUE, SUM_HOURS
from tallybook.session import ensure_checkpoint_dir
from tallybook.sources.tables import Tables


def billing_overstatement(t: Tables) -> DataFrame:
    """Account months whose bill changes once every task, form row and contracted month counts only once.

    The tasks are read once: each gives its hours as billed, a copy for every repeated user or team row, and its own
    hours. Their monthly sums are small and are kept, since two reports are made from them.
    """
    work = keep_billable_done(delivered_work(t, None, with_details=False))
    tasks = work.groupBy("account_id", "task_id", truncate_to_month(F.col("approved_at")).alias("delivered_month"), "task_type_category").agg(
        F.sum("hours").alias("billed"), F.max("hours").alias("once"))
    ensure_checkpoint_dir(work.sparkSession)
    months = tasks.groupBy("account_id", "delivered_month", "task_type_category").agg(
        F.count("*").alias("tasks_delivered"), F.sum("billed").cast(SUM_HOURS).alias("billed"), F.sum("once").cast(SUM_HOURS).alias("once")).checkpoint()

    def statement(schedule: DataFrame, hours: str, suffix: str) -> DataFrame:
        report = billing_report_from(schedule, months.withColumn("delivered_hours", F.col(hours)))
        return report.groupBy("account_id", "month").agg(
            F.sum("hours_delivered").cast(SUM_HOURS).alias(f"hours_{suffix}"),
            F.sum(F.col("included_revenue") + F.col("overage_revenue")).cast(REVENUE).alias(f"revenue_{suffix}"))

    billed = statement(orders_monthly(t.sheets_order_forms), "billed", "billed")
    corrected = statement(orders_monthly_once(t.sheets_order_forms), "once", "corrected")
    return billed.join(corrected, ["account_id", "month"]).where("hours_billed <> hours_corrected OR revenue_billed <> revenue_corrected").select(
        "account_id", "month", "hours_billed", "hours_corrected", "revenue_billed", "revenue_corrected",
        (F.col("revenue_billed") - F.col("revenue_corrected")).cast(REVENUE).alias("overstated_revenue"))


def _time(micros: Column) -> Column:
    """The zone-less time so many microseconds after 1970 began."""
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def merge_overlaps(spans: DataFrame, group: str, block: str = "block") -> DataFrame:
    """``spans`` (``group``, ``start``, ``end``, any summary columns) with ``block``, the first start of the chain of overlapping
    spans that each belongs to. Spans that only touch do not overlap.

    Its window sorts all spans of a group, so reduce a large group first.
    """
    earlier = Window.partitionBy(group).orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    latest_end = F.max("end").over(earlier)
    fresh = spans.withColumn("_fresh", F.when(latest_end.isNull() | (latest_end <= F.col("start")), F.col("start")))
    so_far = Window.partitionBy(group).orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    return fresh.withColumn(block, F.max("_fresh").over(so_far)).drop("_fresh")


def overlapping_time_reports(t: Tables) -> DataFrame:
    """Blocks of a tester's time reports that overlap on the clock, directly or through a chain, and the time booked twice.

    Reports are merged within each day first. What remains of a day is apart on the clock, so even a tester with very many
    reports leaves few rows for the merge over all days.
    """
    tasks = current_tasks(t.project_tasks.select("id", "account_id", "assigned_to_user_id", "foreign_key_type", "starts_at", "hours", "updated_at"))
    reports = tasks.where("foreign_key_type = 'time_reporting' AND assigned_to_user_id IS NOT NULL AND starts_at IS NOT NULL AND hours > 0")
    start = epoch_micros(F.col("starts_at"))
    spans = reports.select(F.col("assigned_to_user_id").alias("user_id"), "account_id", "hours", start.alias("start"),
                           (start + (F.col("hours") * 3600).cast("long") * 1_000_000).alias("end"))
    days = merge_overlaps(spans.withColumn("day", F.struct("user_id", F.floor(F.col("start") / 86_400_000_000))), "day", "day_block")
    parts = days.groupBy("user_id", "day_block", "account_id").agg(
        F.max("end").alias("end"), F.count("*").alias("reports"), F.sum("hours").alias("hours")).withColumnRenamed("day_block", "start")
    blocks = merge_overlaps(parts, "user_id").groupBy("user_id", "block").agg(
        F.max("end").alias("end"), F.sum("reports").alias("reports"), F.count_distinct("account_id").alias("accounts"),
        F.sum("hours").cast(SUM_HOURS).alias("booked_hours")).where("reports > 1")
    excess = (F.col("booked_hours") * 3600).cast("long") * 1_000_000 - (F.col("end") - F.col("block"))
    return blocks.select("user_id", _time(F.col("block")).alias("block_start"), _time(F.col("end")).alias("block_end"), "reports", "accounts",
                         "booked_hours", F.floor(excess / 1_000_000).alias("excess_seconds"))
