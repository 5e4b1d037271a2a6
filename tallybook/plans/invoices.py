"""Invoices: what each task costs, what every month's closing adds to the bills, and how term contracts run down."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import billing as rules
from tallybook.functions.tasks import truncate_to_day, truncate_to_month
from tallybook.operators.tasks import after_cutoff, attach_category, keep_billable_done
from tallybook.plans.delivery import TASK_COLUMNS, attach_people, delivered_monthly, delivered_work, keep_billable
from tallybook.plans.orders import orders_monthly, orders_monthly_once
from tallybook.schemas import DEFAULT_CUTOFF, HOURS, REVENUE, SUM_HOURS
from tallybook.sources.tables import Tables

FIRST_CLOSING = "2024-02-01"


def contract_months(t: Tables) -> DataFrame:
    """Contract rows to bill against: their keys (``_account``, ``_month``, ``_type``), form, usage mode and amounts."""
    zero = F.lit(0).cast(HOURS)
    return orders_monthly(t.sheets_order_forms, with_form_id=True).select(
        F.col("account_id").alias("_account"), F.col("order_month").alias("_month"), F.lower("order_type").alias("_type"), "order_form_id",
        "hours_usage", *(F.coalesce(c, zero).alias(c) for c in ("hours_included_monthly", "rate", "overage_fee")))


def with_contracts(work: DataFrame, t: Tables, category: str = "task_type_category") -> DataFrame:
    """Every row of ``work`` (``account_id``, ``month``, ``category``) with each contract row it is billed under; work that no
    contract covers stays once, with no allowance, rate or fee."""
    match = ((F.col("account_id") == F.col("_account")) & (F.col("month") == F.col("_month")) & (F.lower(category) == F.col("_type")))
    amounts = {c: F.coalesce(c, F.lit(0).cast(HOURS)) for c in ("hours_included_monthly", "rate", "overage_fee")}
    return work.join(contract_months(t), match, "left").drop("_account", "_month", "_type").withColumns(amounts)


def invoice_line_items(t: Tables) -> DataFrame:
    """Every billed task with the hours it took of the month's allowance, its overage, and what both cost.

    Tasks use up the allowance by approval day, then by id. The hours booked before a task do not depend on the contract,
    so they are summed up before contracts multiply the tasks: first over the days of a month, then within each day, which
    keeps the sorted groups of an account with very many tasks short.
    """
    work = keep_billable_done(delivered_work(t, None, with_details=False))
    tasks = work.groupBy("account_id", "task_id", "task_type_category", "approved_at").agg(
        F.coalesce(F.sum("hours"), F.lit(0)).cast(SUM_HOURS).alias("hours")).withColumn("month", truncate_to_month(F.col("approved_at")))
    group = ["account_id", "month", "task_type_category"]
    earlier_days = Window.partitionBy(*group).orderBy("approved_at").rowsBetween(Window.unboundedPreceding, -1)
    days = tasks.groupBy(*group, "approved_at").agg(F.sum("hours").alias("_day")).select(
        F.col("account_id").alias("_a"), F.col("approved_at").alias("_d"), F.col("task_type_category").alias("_c"),
        F.coalesce(F.sum("_day").over(earlier_days), F.lit(0)).alias("_earlier"))
    same_day = ((F.col("account_id") == F.col("_a")) & (F.col("approved_at") == F.col("_d")) & F.col("task_type_category").eqNullSafe(F.col("_c")))
    in_day = Window.partitionBy("account_id", "task_type_category", "approved_at").orderBy("task_id").rowsBetween(Window.unboundedPreceding, 0)
    until = tasks.withColumn("_until", F.sum("hours").over(in_day)).join(days, same_day).drop("_a", "_d", "_c") \
        .withColumn("_after", (F.col("_earlier") + F.col("_until")).cast(SUM_HOURS))
    lines = with_contracts(until, t)
    allowance = F.col("hours_included_monthly")
    included = (F.least("_after", allowance) - F.least(F.col("_after") - F.col("hours"), allowance)).cast(SUM_HOURS)
    lines = lines.withColumn("included_hours", included).withColumn("overage_hours", (F.col("hours") - F.col("included_hours")).cast(SUM_HOURS))
    return lines.select(
        "account_id", "month", "order_form_id", "task_type_category", "task_id", "hours", "included_hours", "overage_hours",
        rules.included_revenue(F.col("included_hours"), F.col("rate")).alias("included_revenue"),
        rules.overage_revenue(F.col("overage_hours"), F.col("overage_fee"), F.col("hours_usage")).alias("overage_revenue"))


def closing_after(time: Column) -> Column:
    """The first closing at which something known since ``time`` counts: 00:00 on the first of a later month."""
    return F.greatest(F.add_months(truncate_to_month(time), 1), F.lit(FIRST_CLOSING).cast("date"))


def monthly_invoice_run(t: Tables) -> DataFrame:
    """What each monthly closing adds to the bill of every account and month, corrections of earlier months included.

    A task version counts from the first closing after it became known to the first one after the next version did. All
    closings come from one pass: each version adds its hours at the one closing and takes them back at the other, and the
    running total of a work type only changes at closings where such hours arise. A bill is a sum over work types and
    contracts, so its change is the sum of theirs.
    """
    by_time = Window.partitionBy("id").orderBy("updated_at")
    versions = t.project_tasks.select(*TASK_COLUMNS, "updated_at").withColumn("_next", F.lead("updated_at").over(by_time))
    spans = versions.withColumns({"_from": closing_after(F.col("updated_at")), "_to": closing_after(F.col("_next"))}) \
        .where(F.col("_next").isNull() | (F.col("_from") < F.col("_to"))).withColumn("_to", F.when(F.col("_next").isNotNull(), F.col("_to")))
    tasks = keep_billable_done(spans.where(after_cutoff(DEFAULT_CUTOFF))).drop("updated_at", "_next")
    work = attach_people(attach_category(keep_billable(tasks, t), t.task_type_categories), t)
    changes = work.select("account_id", truncate_to_month(F.col("approved_at")).alias("month"), "task_type_category", F.inline(F.array(
        F.struct(F.col("_from").alias("closing"), F.col("hours").alias("change")),
        F.struct(F.col("_to").alias("closing"), (-F.col("hours")).alias("change"))))).where("closing IS NOT NULL")
    group = ["account_id", "month", "task_type_category"]
    until = Window.partitionBy(*group).orderBy("closing").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.groupBy(*group, "closing").agg(F.coalesce(F.sum("change"), F.lit(0)).cast(SUM_HOURS).alias("change")) \
        .where("change <> 0").withColumn("after", F.sum("change").over(until).cast(SUM_HOURS))
    lines = with_contracts(totals, t)

    def revenue(hours: Column) -> Column:
        included, overage = (split(hours, F.col("hours_included_monthly")) for split in (rules.included_hours, rules.overage_hours))
        return rules.included_revenue(included, F.col("rate")) + rules.overage_revenue(overage, F.col("overage_fee"), F.col("hours_usage"))

    invoices = lines.groupBy("closing", "account_id", "month").agg(
        F.sum("change").cast(SUM_HOURS).alias("hours_invoiced"),
        F.sum(revenue(F.col("after")) - revenue(F.col("after") - F.col("change"))).cast(REVENUE).alias("revenue_invoiced"))
    ended_before = (F.col("closing") > F.lit(FIRST_CLOSING).cast("date")) & (F.add_months("month", 2) <= F.col("closing"))
    return invoices.where("hours_invoiced <> 0 OR revenue_invoiced <> 0").withColumn("is_correction", ended_before)


def term_hours_burndown(t: Tables) -> DataFrame:
    """How contracts sold per term use up their total hours, month by month; copied form rows count once, and work approved
    at any time counts."""
    forms = t.sheets_order_forms.where(F.col("hours_usage") == "Per term")
    contract = [*forms.columns, "order_type"]
    terms = orders_monthly_once(forms).where("hours_included IS NOT NULL").withColumnRenamed("order_month", "month")
    worked = delivered_monthly(delivered_work(t, None, cutoff=None, with_details=False)).groupBy(
        F.col("account_id").alias("_account"), F.col("delivered_month").alias("_month"), F.lower("task_type_category").alias("_type")).agg(
        F.sum("delivered_hours").alias("_hours"))
    match = (F.col("account_id") == F.col("_account")) & (F.col("month") == F.col("_month")) & (F.lower("order_type") == F.col("_type"))
    so_far = Window.partitionBy(*contract).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    rows = terms.join(worked, match, "left").withColumn("delivered_hours", F.coalesce("_hours", F.lit(0)).cast(SUM_HOURS))
    rows = rows.withColumn("used_hours", F.sum("delivered_hours").over(so_far).cast(SUM_HOURS))
    return rows.select("account_id", "order_form_id", "order_type", "month", "hours_included", "delivered_hours", "used_hours",
                       (F.col("hours_included") - F.col("used_hours")).cast(SUM_HOURS).alias("remaining_hours"))
