"""Operational analytics over the current tasks: lateness, backlog, runs, devices, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.tasks import epoch_micros, truncate_to_month
from tallybook.operators.stats import exact_median, hash_uniform
from tallybook.operators.tasks import keep_billable_done, resolve_response
from tallybook.operators.versions import current_tasks
from tallybook.schemas import HOURS, SUM_HOURS
from tallybook.sources.tables import Tables

PERCENTILE_ACCURACY = 10000


def _tasks(t: Tables) -> DataFrame:
    return current_tasks(t.project_tasks)


def overdue_tasks(t: Tables) -> DataFrame:
    """Done tasks finished after their due time, with whole seconds late."""
    late = F.floor((epoch_micros(F.col("done_at")) - epoch_micros(F.col("due_at"))) / 1_000_000)
    return (_tasks(t).where((F.col("is_done") == 1) & F.col("done_at").isNotNull() & F.col("due_at").isNotNull()
                            & (F.col("done_at") > F.col("due_at")))
            .select(F.col("id").alias("task_id"), "account_id", "due_at", "done_at",
                    late.cast("bigint").alias("late_seconds")))


def open_task_backlog(t: Tables) -> DataFrame:
    """Open tasks and their planned hours per account and creation month."""
    return (_tasks(t).where(F.col("is_done") == 0)
            .groupBy("account_id", truncate_to_month(F.col("created_at")).alias("created_month"))
            .agg(F.count(F.lit(1)).alias("open_tasks"),
                 F.coalesce(F.sum("hours"), F.lit(0)).cast(SUM_HOURS).alias("open_hours")))


def run_delivery_summary(t: Tables) -> DataFrame:
    """Work per test run that tasks reference: tasks, done tasks, done hours, accounts."""
    runs = t.runs.select(F.col("id").alias("run_id"), "start_date", "end_date")
    tasks = _tasks(t).where(F.col("test_cycle_id").isNotNull())
    done = F.col("is_done") == 1
    return (tasks.join(runs, F.col("test_cycle_id") == F.col("run_id"), "inner")
            .groupBy("run_id", "start_date", "end_date")
            .agg(F.count(F.lit(1)).alias("tasks"), F.count(F.when(done, 1)).alias("done_tasks"),
                 F.coalesce(F.sum(F.when(done, F.col("hours"))), F.lit(0)).cast(SUM_HOURS).alias("done_hours"),
                 F.count_distinct("account_id").alias("accounts")))


def device_usage_summary(t: Tables) -> DataFrame:
    """Tasks and hours per device description, through each task's resolved response."""
    tasks = resolve_response(_tasks(t).select("id", "foreign_key", "foreign_key_type", "hours"),
                             t.task_list_responses).where(F.col("response_id").isNotNull())
    devices = (t.task_list_response_devices.where(F.col("description").isNotNull())
               .select(F.col("task_list_response_id").alias("response_id"), "description").distinct())
    per_task = tasks.join(devices, "response_id", "inner").select("id", "description", "hours")
    return per_task.groupBy("description").agg(F.count(F.lit(1)).alias("tasks"),
                                                F.sum("hours").cast(SUM_HOURS).alias("hours"))


def top_device_descriptions(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` descriptions used in the most responses; ties by description, binary order."""
    counts = (t.task_list_response_devices.where(F.col("description").isNotNull())
              .groupBy("description").agg(F.count_distinct("task_list_response_id").alias("responses")))
    order = [F.col("responses").desc(), F.col("description").asc()]
    # Top-k: each partition keeps its best k before the merge; the final window sees only k rows.
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "description",
                      "responses")


def eligible_tasks(t: Tables) -> DataFrame:
    """Current tasks that count for billing: approval time set, billable and done."""
    return keep_billable_done(_tasks(t))


def task_sketches_monthly(t: Tables, lg_config_k: int = 12) -> DataFrame:
    """Per account and approval month, a mergeable HLL sketch of the distinct billable task ids.

    Sketches are small and can be stored; unioning them (``hll_union_agg``) answers distinct
    counts over any range of months without rereading tasks."""
    return (eligible_tasks(t).groupBy("account_id", truncate_to_month(F.col("approved_at")).alias("approved_month"))
            .agg(F.hll_sketch_agg("id", lg_config_k).alias("sketch")))


def approx_distinct_tasks_monthly(t: Tables, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct billable tasks per account and approval month.

    DataSketches HLL with 2^12 registers: small groups are counted exactly (the sketch keeps
    a list of hashed ids until it fills), large ones with about 1.6% relative standard error."""
    return task_sketches_monthly(t, lg_config_k).select(
        "account_id", "approved_month", F.hll_sketch_estimate("sketch").alias("approx_tasks"))


def approval_lag_quantiles(t: Tables) -> DataFrame:
    """Median and 90th percentile of hours from done to approval, per account (approximate)."""
    lag = (epoch_micros(F.col("approved_at")) - epoch_micros(F.col("done_at"))) / 3.6e9
    tasks = _tasks(t).where((F.col("is_approved") == 1) & F.col("done_at").isNotNull()
                            & F.col("approved_at").isNotNull()).select("account_id", lag.alias("lag_hours"))
    q = F.percentile_approx("lag_hours", [0.5, 0.9], PERCENTILE_ACCURACY)
    return tasks.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "account_id", "n", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))


def task_hours_quantiles(t: Tables) -> DataFrame:
    """Quartiles and 95th percentile of task hours per category title (approximate)."""
    types = t.task_types.select(F.col("id").alias("task_type_id"), "task_type_category_id")
    cats = t.task_type_categories.select(F.col("id").alias("task_type_category_id"), F.col("title").alias("category"))
    tasks = (_tasks(t).where(F.col("hours").isNotNull()).select("task_type_id", "hours")
             .join(types, "task_type_id", "inner").join(cats, "task_type_category_id", "inner"))
    q = F.percentile_approx("hours", [0.25, 0.5, 0.75, 0.95], PERCENTILE_ACCURACY)
    g = tasks.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("category", "n", *[F.col("_q")[i].cast(HOURS).alias(n)
                                        for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def task_audit_sample(t: Tables, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible audit sample of billable tasks: each chosen independently with ``fraction``,
    plus one task for every account none of whose tasks was chosen."""
    e = eligible_tasks(t).select(F.col("id").alias("task_id"), "account_id", "hours").withColumn(
        "_u", hash_uniform(seed, "task_id"))
    chosen = e.where(F.col("_u") < fraction).select("task_id", "account_id", "hours")
    per_account = e.groupBy("account_id").agg(
        F.max((F.col("_u") < fraction).cast("int")).alias("_any"),
        F.min(F.struct("_u", "task_id", "hours")).alias("_pick"))
    fallback = per_account.where(F.col("_any") == 0).select(
        F.col("_pick.task_id").alias("task_id"), "account_id", F.col("_pick.hours").alias("hours"))
    return chosen.unionByName(fallback)


def hours_outlier_tasks(t: Tables, threshold: float = 5.0) -> DataFrame:
    """Tasks whose hours lie more than ``threshold`` median absolute deviations from their type's median."""
    tasks = _tasks(t).where(F.col("hours").isNotNull()).select("id", "task_type_id", "hours")
    med = exact_median(tasks, ["task_type_id"], "hours", "type_median")
    dev = tasks.join(med, "task_type_id").withColumn(
        "_dev", F.abs(F.col("hours").cast("double") - F.col("type_median")))
    mad = exact_median(dev, ["task_type_id"], "_dev", "type_mad")
    return (dev.join(mad, "task_type_id")
            .where((F.col("type_mad") > 0) & (F.col("_dev") > threshold * F.col("type_mad")))
            .select(F.col("id").alias("task_id"), "task_type_id", "hours", "type_median", "type_mad"))


def late_approvals(t: Tables, min_days: int = 30) -> DataFrame:
    """Done tasks approved ``min_days`` or more after they were done, per account and approval
    month. Billing follows the approval month, so late approvals land in months that may have
    been billed already; this report sizes that restatement risk."""
    lag = F.datediff(F.col("approved_at").cast("date"), F.col("done_at").cast("date"))
    late = (_tasks(t).where((F.col("is_done") == 1) & F.col("done_at").isNotNull() & F.col("approved_at").isNotNull())
            .where(lag >= min_days))
    return late.groupBy("account_id", truncate_to_month(F.col("approved_at")).alias("approved_month")).agg(
        F.count(F.lit(1)).alias("late_tasks"), F.coalesce(F.sum("hours"), F.lit(0)).cast(SUM_HOURS).alias("late_hours"),
        F.max(lag).cast("int").alias("max_lag_days"))
