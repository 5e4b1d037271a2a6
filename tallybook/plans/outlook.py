"""Looking ahead of the bill: revenue earned but not yet approved, and terms for contracts that are about to end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions import billing as rules
from tallybook.functions.tasks import truncate_to_month
from tallybook.plans.delivery import delivered_monthly, delivered_work
from tallybook.plans.invoices import with_contracts
from tallybook.plans.orders import orders_monthly_once
from tallybook.schemas import HOURS, REVENUE, SUM_HOURS
from tallybook.sources.tables import Tables


def _revenue(hours: Column, allowance: Column) -> tuple[Column, Column]:
    """Included and overage revenue of a month's hours under the contract of the row."""
    return (rules.included_revenue(rules.included_hours(hours, allowance), F.col("rate")),
            rules.overage_revenue(rules.overage_hours(hours, allowance), F.col("overage_fee"), F.col("hours_usage")))


def accrued_revenue(t: Tables) -> DataFrame:
    """What done work that still waits for approval will earn, per account, month done and work type.

    Approved work of the month uses the allowance first; the revenue is what the waiting hours add to it. Approved and
    waiting hours are summed in one pass over the tasks, before contracts are attached.
    """
    work = delivered_work(t, None, cutoff=None, with_details=False).where("is_done = 1 AND is_billable = 1")
    waiting = F.col("approved_at").isNull()
    work = work.where(~waiting | ((F.col("is_approved") == 0) & F.col("done_at_utc").isNotNull()))
    month = truncate_to_month(F.coalesce("approved_at", "done_at_utc")).alias("month")
    zero = F.lit(0)
    groups = work.groupBy("account_id", month, "task_type_category").agg(
        F.count_distinct(F.when(waiting, F.col("task_id"))).alias("waiting_tasks"),
        F.coalesce(F.sum(F.when(waiting, F.col("hours"))), zero).cast(SUM_HOURS).alias("waiting_hours"),
        F.coalesce(F.sum(F.when(~waiting, F.col("hours"))), zero).cast(SUM_HOURS).alias("approved_hours")).where("waiting_tasks > 0")
    both = (F.col("approved_hours") + F.col("waiting_hours")).cast(SUM_HOURS)
    after, before = (_revenue(hours, F.col("hours_included_monthly")) for hours in (both, F.col("approved_hours")))
    priced = with_contracts(groups, t).groupBy("account_id", "month", "task_type_category", "waiting_tasks", "waiting_hours").agg(
        F.sum(after[0] - before[0]).alias("included"), F.sum(after[1] - before[1]).alias("overage"))
    return priced.groupBy("account_id", "month", F.lower("task_type_category").alias("task_type")).agg(
        F.sum("waiting_tasks").alias("waiting_tasks"), F.sum("waiting_hours").cast(SUM_HOURS).alias("waiting_hours"),
        F.sum("included").cast(REVENUE).alias("included_revenue"), F.sum("overage").cast(REVENUE).alias("overage_revenue"))


def contract_renewal_proposal(t: Tables, as_of: str | None = None, months_ahead: int = 6, covered: float = 0.8) -> DataFrame:
    """The next monthly allowance for every contract and work type about to end, and the revenue to expect from it.

    A contract is due for renewal if it has ended or ends within ``months_ahead`` months, and no order form covers a later
    month for the same account and work type. Its complete months before ``as_of`` (by default the last approval in the data) are its
    history, months without work included. The proposal is the smallest whole number of hours that would have been enough in
    the share ``covered`` of them. Revenue is the average a month had the history been billed with the proposed or the
    current allowance, at today's rate and fee. Work types with neither an allowance nor any work get no proposal, nor do
    contracts without a complete month.
    """
    last = F.lit(as_of) if as_of else F.lit(t.project_tasks.agg(F.max("approved_at")).first()[0])
    now = truncate_to_month(last)
    terms = ["account_id", "order_form_id", "order_type", "hours_usage", "hours_included_monthly", "rate", "overage_fee"]
    schedule = orders_monthly_once(t.sheets_order_forms).select(*terms, "order_month").distinct()
    worked = delivered_monthly(delivered_work(t, None, cutoff=None, with_details=False)).groupBy(
        F.col("account_id").alias("_account"), F.col("delivered_month").alias("_month"), F.lower("task_type_category").alias("_type")).agg(
        F.sum("delivered_hours").cast(SUM_HOURS).alias("_hours"))
    match = (F.col("account_id") == F.col("_account")) & (F.col("order_month") == F.col("_month")) & (F.lower("order_type") == F.col("_type"))
    used = F.when(F.col("order_month") < now, F.coalesce("_hours", F.lit(0).cast(SUM_HOURS)))
    # A contract has few months, so its history fits in a row.
    contracts = schedule.join(worked, match, "left").groupBy(*terms).agg(
        F.max("order_month").alias("last_month"), F.sort_array(F.collect_list(used)).alias("history"))
    latest = F.max("last_month").over(Window.partitionBy("account_id", "order_type"))
    contracts = contracts.withColumn("_latest", latest).where(
        (F.col("last_month") == F.col("_latest")) & (F.col("last_month") <= F.add_months(now, months_ahead)) & (F.size("history") > 0))
    enough = F.element_at("history", F.ceil(F.size("history") * F.lit(covered).cast("decimal(4,3)")).cast("int"))
    contracts = contracts.withColumns({
        "current_allowance": F.coalesce("hours_included_monthly", F.lit(0).cast(HOURS)), "proposed_allowance": F.ceil(enough).cast(HOURS)})

    def average(value) -> Column:
        total = F.aggregate("history", F.lit(0).cast(REVENUE), lambda s, hours: (s + F.coalesce(value(hours), F.lit(0))).cast(REVENUE))
        return F.round(total / F.size("history"), 2).cast(SUM_HOURS)

    return contracts.where((F.col("current_allowance") > 0) | (F.element_at("history", -1) > 0)).select(
        "account_id", "order_form_id", "order_type", "hours_usage", "last_month", F.size("history").alias("months_used"),
        average(lambda hours: hours).alias("average_hours"), "current_allowance", "proposed_allowance",
        *(average(lambda hours, a=a: sum(F.coalesce(r, F.lit(0)) for r in _revenue(hours, F.col(f"{a}_allowance")))).alias(f"{a}_revenue")
          for a in ("current", "proposed")))
