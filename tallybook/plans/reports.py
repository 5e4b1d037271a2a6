"""Reports built on the billing report and its inputs, over all accounts.

They answer the questions around a bill: what each account owes per month, who the largest
accounts are, which work no contract covers, which allowances go unused, which months are
contracted twice, and how delivered work splits by team, country and creator role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybook.functions.tasks import truncate_to_month
from tallybook.operators.contracts import explode_month_list
from tallybook.operators.graph import connected_components
from tallybook.operators.tasks import keep_billable_done
from tallybook.plans.billing import billing_report_from
from tallybook.plans.delivery import delivered_monthly, delivered_work
from tallybook.plans.orders import orders_monthly
from tallybook.schemas import REVENUE, SUM_HOURS
from tallybook.sources.tables import Tables


def all_accounts_report(t: Tables) -> DataFrame:
    """The billing report with the account filter off."""
    return billing_report_from(orders_monthly(t.sheets_order_forms), delivered_monthly(delivered_work(t, None, with_details=False)))


def _sum(col: str, dtype) -> F.Column:
    return F.sum(col).cast(dtype).alias(col)


def account_month_statement(t: Tables) -> DataFrame:
    """Each account's monthly bill across work types."""
    return all_accounts_report(t).groupBy("account_id", "month").agg(
        _sum("hours_delivered", SUM_HOURS), _sum("included_hours_billed", SUM_HOURS),
        _sum("overage_hours_billed", SUM_HOURS), _sum("included_revenue", REVENUE),
        _sum("overage_revenue", REVENUE),
    ).withColumn("total_revenue", (F.col("included_revenue") + F.col("overage_revenue")).cast(REVENUE))


def top_accounts_by_revenue(t: Tables, k: int = 10) -> DataFrame:
    """Per month, the ``k`` accounts with the highest billed revenue; ties go to the smaller id.

    The rank filter is applied inside each partition before the shuffle on month, so only ``k``
    candidates per month and partition move."""
    totals = all_accounts_report(t).groupBy("month", "account_id").agg(
        F.sum(F.col("included_revenue") + F.col("overage_revenue")).cast(REVENUE).alias("total_revenue"))
    w = Window.partitionBy("month").orderBy(F.col("total_revenue").desc(), F.col("account_id").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "account_id", "total_revenue"))


def _type_key(col: str) -> F.Column:
    return F.lower(F.col(col))


def unbilled_work(t: Tables) -> DataFrame:
    """Delivery groups that no contract month covers (billed as overage at zero revenue)."""
    dm = delivered_monthly(delivered_work(t, None, with_details=False))
    om = orders_monthly(t.sheets_order_forms).select(
        F.col("account_id").alias("_a"), F.col("order_month").alias("_m"), _type_key("order_type").alias("_k"))
    cond = ((F.col("account_id") == F.col("_a")) & (F.col("delivered_month") == F.col("_m"))
            & (_type_key("task_type_category") == F.col("_k")))
    return dm.join(om, cond, "left_anti").select("account_id", "delivered_month", "task_type_category",
                                                 "delivered_hours", "tasks_delivered")


def unused_allowance(t: Tables) -> DataFrame:
    """Contract months with an allowance but no matching delivered work."""
    om = orders_monthly(t.sheets_order_forms).where(F.col("hours_included_monthly") > 0)
    dm = delivered_monthly(delivered_work(t, None, with_details=False)).select(
        F.col("account_id").alias("_a"), F.col("delivered_month").alias("_m"),
        _type_key("task_type_category").alias("_k"))
    cond = ((F.col("account_id") == F.col("_a")) & (F.col("order_month") == F.col("_m"))
            & (_type_key("order_type") == F.col("_k")))
    return om.join(dm, cond, "left_anti").select("account_id", "order_month", "order_type", "hours_usage",
                                                 "hours_included_monthly")


def double_billed_months(t: Tables) -> DataFrame:
    """Account months and work types contracted more than once."""
    om = orders_monthly(t.sheets_order_forms, with_form_id=True)
    return (om.groupBy("account_id", "order_month", _type_key("order_type").alias("type_key"))
            .agg(F.count(F.lit(1)).alias("contract_rows"), F.count_distinct("order_form_id").alias("distinct_forms"))
            .where(F.col("contract_rows") > 1))


def contract_utilization(t: Tables) -> DataFrame:
    """Share of each account's allowance per work type that delivered work used, over all months."""
    agg = all_accounts_report(t).groupBy("account_id", _type_key("task_type").alias("type_key")).agg(
        F.sum("hours_included_monthly").cast(SUM_HOURS).alias("allowance"),
        F.sum("hours_delivered").cast(SUM_HOURS).alias("delivered"),
        F.sum("included_hours_billed").cast(SUM_HOURS).alias("used"))
    return agg.withColumn("utilization", F.when(F.col("allowance") != 0,
                                                F.col("used").cast("double") / F.col("allowance").cast("double")))


def contracted_month_islands(t: Tables) -> DataFrame:
    """Runs of consecutive contracted months per account and work type (gaps and islands).

    A month's index minus its rank within the account and type is constant along a run."""
    om = orders_monthly(t.sheets_order_forms).where(F.col("hours_included_monthly").isNotNull())
    months = om.select("account_id", _type_key("order_type").alias("type_key"), "order_month").distinct()
    idx = F.year("order_month") * 12 + F.month("order_month")
    w = Window.partitionBy("account_id", "type_key").orderBy("order_month")
    runs = months.withColumn("_run", idx - F.row_number().over(w))
    return runs.groupBy("account_id", "type_key", "_run").agg(
        F.min("order_month").alias("start_month"), F.max("order_month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months")).drop("_run")


def _billable_work(t: Tables) -> DataFrame:
    return keep_billable_done(delivered_work(t, None, with_details=False)).withColumn(
        "approved_month", truncate_to_month(F.col("approved_at")))


def delivered_hours_by_team(t: Tables) -> DataFrame:
    """Billable delivered tasks and hours per primary team (verbatim) and approval month."""
    return _billable_work(t).groupBy("team_name", "approved_month").agg(
        F.count_distinct("task_id").alias("tasks"), F.sum("hours").cast(SUM_HOURS).alias("hours"))


def delivered_hours_by_assignee_country(t: Tables) -> DataFrame:
    """Billable delivered tasks and hours per trimmed, lower-cased assignee country and approval month."""
    key = F.lower(F.regexp_replace("assignee_country", r"(?U)^\s+|\s+$", ""))
    return _billable_work(t).groupBy(key.alias("country_key"), "approved_month").agg(
        F.count_distinct("task_id").alias("tasks"), F.sum("hours").cast(SUM_HOURS).alias("hours"))


def creator_role_mix(t: Tables) -> DataFrame:
    """Delivered tasks and hours per account and creator role, all accounts."""
    return delivered_work(t, None, with_details=False).groupBy("account_id", "creator_role").agg(
        F.count_distinct("task_id").alias("tasks"), F.sum("hours").cast(SUM_HOURS).alias("hours"))


def order_form_overlap_groups(t: Tables) -> DataFrame:
    """Order forms of one account that share a contracted month, directly or through a chain,
    grouped; each group is named by its smallest form id."""
    months = explode_month_list(t.sheets_order_forms.select("account_id", "order_form_id", "lookup_months"),
                                keep=["account_id", "order_form_id"])
    membership = months.select("order_form_id", "account_id", "order_month")
    comp = connected_components(membership, "order_form_id", ["account_id", "order_month"])
    forms = membership.groupBy("order_form_id").agg(F.min("account_id").alias("account_id"))
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (forms.join(comp, "order_form_id").join(sized, "component")
            .select("order_form_id", "account_id", F.col("component").alias("group_id"), "group_size"))


def billing_report_all_accounts(t: Tables) -> DataFrame:
    """The billing report for every account: the base of statements, utilization and rankings."""
    return all_accounts_report(t)
