"""Drill-down views of the individual billing steps, each over the current tables.

Every view runs one step of the report on its own (a label, a filter, a join, a month-list
rule, a report stage) so the step can be inspected and checked in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions import billing as rules
from tallybook.functions.months import BLANK, list_count, list_fields, serial_to_date
from tallybook.functions.tasks import (
    creator_role, effective_done_time, task_status_label, truncate_to_day, truncate_to_month,
)
from tallybook.operators import tasks as ops
from tallybook.operators.contracts import explode_month_list, unpivot_order_types
from tallybook.operators.devices import device_listagg
from tallybook.operators.joins import left_join_nullable
from tallybook.operators.versions import current_tasks
from tallybook.plans.billing import coalesce_zero_fill, derive_billing, join_ordered_delivered
from tallybook.plans.delivery import delivered_monthly, delivered_work
from tallybook.plans.orders import orders_monthly
from tallybook.schemas import DEFAULT_ACCOUNTS, DEFAULT_CUTOFF, EXCLUDED_CATEGORIES
from tallybook.sources.tables import Tables


def tasks_now(t: Tables) -> DataFrame:
    return current_tasks(t.project_tasks)


# -- task attributes ---------------------------------------------------------------------------

def task_projection(t: Tables) -> DataFrame:
    return tasks_now(t).select(
        "account_id", F.col("id").alias("task_id"), truncate_to_day(F.col("created_at")).alias("created_at"),
        "is_done", F.col("starts_at").alias("started_at_utc"), "due_at", "is_approved",
        truncate_to_day(F.col("approved_at")).alias("approved_at"), "is_billable", "assigned_to_user_id",
        F.col("foreign_key_type").alias("task_origin"), "hours")


def creator_roles(t: Tables) -> DataFrame:
    users = t.sheets_users.select(F.col("id").alias("_creator"), "job_title", "user_type_id")
    j = left_join_nullable(tasks_now(t).select("id", "created_by"), users, "created_by", "_creator")
    return j.select(F.col("id").alias("task_id"), "created_by",
                    creator_role(F.col("job_title"), F.col("user_type_id")).alias("creator_role"))


def task_status_labels(t: Tables) -> DataFrame:
    return tasks_now(t).select(F.col("id").alias("task_id"), "is_done", "is_approved",
                               task_status_label(F.col("is_done"), F.col("is_approved")).alias("is_done_str"))


def effective_done_times(t: Tables) -> DataFrame:
    return tasks_now(t).select(
        F.col("id").alias("task_id"),
        effective_done_time(F.col("foreign_key_type"), F.col("starts_at"), F.col("done_at")).alias("done_at_utc"))


def task_days(t: Tables) -> DataFrame:
    return tasks_now(t).select(F.col("id").alias("task_id"), truncate_to_day(F.col("created_at")).alias("created_day"),
                               truncate_to_day(F.col("approved_at")).alias("approved_day"))


def task_months(t: Tables) -> DataFrame:
    return tasks_now(t).select(F.col("id").alias("task_id"),
                               truncate_to_month(F.col("approved_at")).alias("approved_month"))


# -- filters -----------------------------------------------------------------------------------

def account_tasks(t: Tables, account_ids=DEFAULT_ACCOUNTS) -> DataFrame:
    tasks = ops.filter_accounts(tasks_now(t).select("id", "account_id"), account_ids)
    return ops.keep_existing_accounts(tasks, t.accounts).select("account_id", F.col("id").alias("task_id"))


def unmanaged_project_tasks(t: Tables) -> DataFrame:
    return ops.keep_unmanaged_projects(tasks_now(t).select("id", "project_id"), t.projects).select(
        F.col("id").alias("task_id"), "project_id")


def billable_category_tasks(t: Tables, excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    return ops.keep_billable_categories(tasks_now(t).select("id", "task_type_id"), t.task_types, excluded).select(
        F.col("id").alias("task_id"), "task_type_category_id")


def cutoff_tasks(t: Tables, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    return ops.keep_after_cutoff(tasks_now(t), cutoff).select(F.col("id").alias("task_id"), "is_approved",
                                                              "approved_at")


def billable_done_tasks(t: Tables) -> DataFrame:
    return ops.keep_billable_done(tasks_now(t)).select(F.col("id").alias("task_id"), "approved_at", "hours")


# -- joins -------------------------------------------------------------------------------------

def task_dimensions(t: Tables) -> DataFrame:
    """Accounts with their tasks, each task's project, type, category and run, and the account's
    teams; every join keeps unmatched rows, accounts without tasks give one row.

    The tasks are on the left of every join that involves the account, the side that Spark can split
    when one account holds a large share of them; accounts without tasks are added afterwards."""
    j = ops.keep_existing_accounts(tasks_now(t).select("id", "account_id", "project_id", "task_type_id", "test_cycle_id"), t.accounts)
    projects = t.projects.select(F.col("id").alias("_pid"), "managed_by_user")
    types = t.task_types.select(F.col("id").alias("_tid"), "task_type_category_id")
    j = left_join_nullable(j, projects, "project_id", "_pid")
    j = left_join_nullable(j, types, "task_type_id", "_tid")
    cats = t.task_type_categories.select(F.col("id").alias("_cid"), F.col("title").alias("category_title"))
    j = left_join_nullable(j, cats, "task_type_category_id", "_cid")
    runs = t.runs.select(F.col("id").alias("_rid"), F.col("start_date").alias("run_start_date"),
                         F.col("end_date").alias("run_end_date"))
    j = left_join_nullable(j, runs, "test_cycle_id", "_rid")
    with_tasks = tasks_now(t).select("account_id").distinct()
    idle = t.accounts.select(F.col("id").alias("account_id")).join(with_tasks, "account_id", "left_anti")
    j = ops.attach_team(j.unionByName(idle, allowMissingColumns=True), t.primary_tms)
    return j.select("account_id", F.col("id").alias("task_id"), "managed_by_user", "task_type_category_id",
                    "category_title", "run_start_date", "run_end_date", "team_name")


def task_user_roles(t: Tables) -> DataFrame:
    tasks = tasks_now(t).select("id", "assigned_to_user_id", "approved_by", "created_by")
    tasks = ops.attach_assignee(tasks, t.sheets_users)
    tasks = ops.attach_approver(tasks, t.sheets_users)
    tasks = ops.attach_creator(tasks, t.sheets_users, with_details=True)
    return tasks.select(F.col("id").alias("task_id"), "assignee_country", "assignee_user_type", "approver_user_type",
                        "creator_job_title", "creator_user_type_id")


def task_responses(t: Tables) -> DataFrame:
    tasks = tasks_now(t).select("id", "foreign_key", "foreign_key_type")
    return ops.resolve_response(tasks, t.task_list_responses).select(
        F.col("id").alias("task_id"), "foreign_key_type", "response_id", "task_list_id")


def task_devices(t: Tables) -> DataFrame:
    tasks = tasks_now(t).select("id", "foreign_key", "foreign_key_type")
    return ops.attach_devices(tasks, t.task_list_responses, t.task_list_response_devices).select(
        F.col("id").alias("task_id"), "devices")


def response_device_lists(t: Tables) -> DataFrame:
    return device_listagg(t.task_list_response_devices)


# -- order forms -------------------------------------------------------------------------------

def order_types(t: Tables) -> DataFrame:
    return unpivot_order_types(t.sheets_order_forms)


def month_tokens(t: Tables) -> DataFrame:
    return explode_month_list(t.sheets_order_forms.select("order_form_id", "lookup_months"),
                              keep=["order_form_id"]).select("order_form_id", "position", "token", "order_month")


def month_positions(t: Tables) -> DataFrame:
    return explode_month_list(t.sheets_order_forms.select("order_form_id", "lookup_months"),
                              keep=["order_form_id"]).select(
        "order_form_id", (F.col("position") - 1).alias("position0"), "token")


def capped_orders_monthly(t: Tables, max_months: int = 50) -> DataFrame:
    return orders_monthly(t.sheets_order_forms, max_months=max_months)


def serial_days(t: Tables) -> DataFrame:
    tokens = (t.sheets_order_forms.select(F.explode(list_fields(F.col("lookup_months"))).alias("_f"))
              .select(F.trim("_f").alias("token")).where(~F.col("token").rlike(BLANK)).distinct())
    return tokens.select("token", F.col("token").cast("int").alias("serial"),
                         serial_to_date(F.col("token")).alias("day"))


def list_tokens(t: Tables) -> DataFrame:
    forms = t.sheets_order_forms.where(F.col("lookup_months").isNotNull()).select("order_form_id", "lookup_months")
    exploded = forms.select("order_form_id", F.posexplode(list_fields(F.col("lookup_months"))).alias("_p", "_f"))
    return exploded.select("order_form_id", (F.col("_p") + 1).cast("int").alias("n"), F.trim("_f").alias("token"))


def list_counts(t: Tables) -> DataFrame:
    return t.sheets_order_forms.select("order_form_id", "lookup_months",
                                       list_count(F.col("lookup_months")).alias("month_count"))


def per_term_shares(t: Tables) -> DataFrame:
    forms = t.sheets_order_forms.select("order_form_id", "type_2_hours_included",
                                        list_count(F.col("lookup_months")).alias("month_count"))
    return forms.where(F.col("type_2_hours_included").isNotNull() & (F.col("month_count") > 0)).select(
        "order_form_id", "month_count",
        rules.decimal_divide_round(F.col("type_2_hours_included"), F.col("month_count")).alias("per_month"))


def monthly_allowances(t: Tables) -> DataFrame:
    forms = t.sheets_order_forms.withColumn("month_count", list_count(F.col("lookup_months")))
    u = unpivot_order_types(forms, keep=["order_form_id", "hours_usage", "month_count"])
    return u.select("order_form_id", "order_type", "hours_usage", "month_count",
                    rules.monthly_allowance(F.col("hours_usage"), F.col("hours_included"), F.col("month_count"))
                    .alias("hours_included_monthly"))


def category_match_keys(t: Tables) -> DataFrame:
    return t.task_type_categories.select("id", "title", F.lower("title").alias("match_key"))


# -- report stages -----------------------------------------------------------------------------

def report_inputs(t: Tables, account_ids=DEFAULT_ACCOUNTS):
    dm = delivered_monthly(delivered_work(t, account_ids, with_details=False))
    return orders_monthly(t.sheets_order_forms), dm


def delivered_monthly_view(t: Tables, account_ids=DEFAULT_ACCOUNTS) -> DataFrame:
    return delivered_monthly(delivered_work(t, account_ids, with_details=False))


def ordered_delivered(t: Tables) -> DataFrame:
    om, dm = report_inputs(t)
    return join_ordered_delivered(om, dm).select(
        "o_account_id", "order_month", "order_type", "hours_usage", "hours_included_monthly", "d_account_id",
        "delivered_month", "task_type_category", "delivered_hours", "tasks_delivered")


def zero_filled(t: Tables) -> DataFrame:
    om, dm = report_inputs(t)
    return coalesce_zero_fill(join_ordered_delivered(om, dm))


def derived_metrics(t: Tables) -> DataFrame:
    return derive_billing(zero_filled(t))


def billed_hours(t: Tables) -> DataFrame:
    f = zero_filled(t)
    return f.select("account_id", "month", "task_type", "hours_delivered", "hours_included_monthly",
                    rules.included_hours(F.col("hours_delivered"), F.col("hours_included_monthly"))
                    .alias("included_hours_billed"),
                    rules.overage_hours(F.col("hours_delivered"), F.col("hours_included_monthly"))
                    .alias("overage_hours_billed"))


def billed_revenue(t: Tables) -> DataFrame:
    return derive_billing(zero_filled(t)).select("account_id", "month", "task_type", "included_revenue",
                                                 "overage_revenue")

