"""Runnable jobs: each takes a session and the folder holding the tables as ``<name>.parquet``.

These are the entry points a scheduler calls. Each reads what it needs, runs the plan and
returns the result DataFrame; jobs that write put their output in a new folder under the
session's shared working folder (``spark.checkpoint.dir``). ``billing_run`` and ``sheet_ingest`` keep their
tables' names from run to run.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.operators import sheets as sheet_ops
from tallybook.operators.stage import stage_materialize
from tallybook.plans import billing as billing_plans
from tallybook.plans import (
    analytics, audits, delivery, double_counting, explanations, ingest, invoices, models, nightly, orders, outlook, publish, reports, views,
)
from tallybook.schemas import DEFAULT_ACCOUNTS, DEFAULT_CUTOFF, EXCLUDED_CATEGORIES, ORDER_FORM_SCHEMA
from tallybook.session import fresh_name, fresh_path, fresh_suffix, work_dir
from tallybook.sources.catalog import drop_table, load_table
from tallybook.sources.tables import Tables, read_table, table_row_counts


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# -- the report and its main stages ------------------------------------------------------------

def billing_report(spark: SparkSession, data_dir: str, account_ids: Iterable[int] | None = DEFAULT_ACCOUNTS,
                   cutoff: str | None = DEFAULT_CUTOFF, excluded: Iterable[int] = EXCLUDED_CATEGORIES,
                   max_months: int | None = None) -> DataFrame:
    """Contracted allowances vs delivered billable hours, by default for account 1078 and approvals from 2024 on."""
    return billing_plans.billing_report(_t(spark, data_dir), account_ids, cutoff, excluded, max_months)


def billing_run(spark: SparkSession, data_dir: str, account_ids: Iterable[int] | None = DEFAULT_ACCOUNTS,
                cutoff: str | None = DEFAULT_CUTOFF, excluded: Iterable[int] = EXCLUDED_CATEGORIES,
                max_months: int | None = None) -> DataFrame:
    """The scheduled run: ingest the workbooks and bill with them, replacing the tables ``billing_users``,
    ``billing_order_forms``, ``billing_delivered_work`` and ``billing_billing_report`` together."""
    return nightly.billing_run(_t(spark, data_dir), os.path.join(work_dir(spark), "billing-run"), account_ids=account_ids,
                               cutoff=cutoff, excluded=excluded, max_months=max_months)


def delivered_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-column task-level fact of delivered work, kept as the session stage ``delivered_work``."""
    return stage_materialize(delivery.delivered_work(_t(spark, data_dir)), "delivered_work")


def orders_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order form row expanded to work types and contracted months with monthly allowances."""
    return orders.orders_monthly(_t(spark, data_dir).sheets_order_forms)


def stage_materialized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered-work fact registered as stage ``delivered_work``, read back by name."""
    stage_materialize(delivery.delivered_work(_t(spark, data_dir)), "delivered_work")
    return spark.table("delivered_work").select(
        "account_id", "task_id", "created_at", "is_done", "is_approved", "approved_at", "is_billable",
        "task_type_category", "hours")


# -- spreadsheet ingest ------------------------------------------------------------------------

def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows")


def sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Users and Order Form tabs of every workbook into the tables ``sheets_users_loaded`` and
    ``sheets_order_forms_loaded``, replacing what earlier runs loaded; per-tab summary."""
    targets = ingest.default_targets(os.path.join(work_dir(spark), "sheet-ingest"), suffix="_loaded")
    return ingest.sheet_ingest(_grid(spark, data_dir), targets)


def sheet_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tabs and write, beside the tables, every cell the lenient conversion rejected."""
    root = fresh_path(spark, "sheet-ingest")
    targets = ingest.default_targets(root, suffix="_" + fresh_suffix())
    q = ingest.Target("sheet_quarantine", f"{root}/sheet_quarantine")
    ingest.sheet_ingest(_grid(spark, data_dir), targets, quarantine=q)
    return spark.read.parquet(q.location)


def billing_report_from_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users and order forms from the workbooks, then bill with them."""
    root = fresh_path(spark, "sheet-ingest")
    targets = ingest.default_targets(root, suffix="_" + fresh_suffix())
    ingest.sheet_ingest(_grid(spark, data_dir), targets)
    users = spark.table(targets["sheets_users"].table)
    forms = spark.table(targets["sheets_order_forms"].table).where(F.col("account_id").isNotNull())
    t = _t(spark, data_dir).with_tables(sheets_users=users, sheets_order_forms=forms)
    return billing_plans.billing_report(t)


def sheet_header_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each workbook's Users and Order Form headers start and end (NULL when the anchor is missing)."""
    return sheet_ops.locate_headers(_grid(spark, data_dir))


def sheet_range_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located tab cut to its table: the header row and every later row, limited to the header's
    columns."""
    grid = _grid(spark, data_dir)
    return sheet_ops.extract_ranges(grid, sheet_ops.locate_headers(grid))


def sheet_header_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row below a header as a record mapping sanitized header names to cells."""
    grid = _grid(spark, data_dir)
    return sheet_ops.promote_header(grid, sheet_ops.locate_headers(grid, with_names=True))


def sheet_schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order Form records converted leniently to the 21 declared order-form columns."""
    grid = _grid(spark, data_dir)
    records = sheet_ops.promote_header(grid, sheet_ops.locate_headers(grid, with_names=True))
    return sheet_ops.conform_records(records.where(F.col("tab") == "Order Form"), ORDER_FORM_SCHEMA)


def sheet_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each tab's header differs from the declared schema: missing, extra and reordered columns."""
    return sheet_ops.header_drift(sheet_ops.locate_headers(_grid(spark, data_dir), with_names=True))


def column_name_sanitize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cell text of the workbooks with the column identifier it would become."""
    from tallybook.functions.names import sanitize_name
    cells = _grid(spark, data_dir).select(F.explode("cells").alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return cells.select("raw", sanitize_name(F.col("raw")).alias("name"))


# -- tables ------------------------------------------------------------------------------------

def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every billing table read with its declared schema, and its row count."""
    return table_row_counts(_t(spark, data_dir))


def table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order forms into a new declared table twice (overwrite, not append) and read it back."""
    name, location = fresh_name("order_forms_load"), fresh_path(spark, "order-forms-load")
    forms = _t(spark, data_dir).sheets_order_forms
    load_table(forms, name, ORDER_FORM_SCHEMA, location)
    return load_table(forms, name, ORDER_FORM_SCHEMA, location)


def table_rollback(spark: SparkSession, name: str) -> None:
    """Undo a table load: drop the table; an absent table is not an error."""
    drop_table(spark, name)


# -- drill-down views, reports and analytics --------------------------------------------------

def task_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tasks with the fact's task attributes: ids, flags, start and due times, hours, and creation
    and approval times cut to midnight."""
    return views.task_projection(_t(spark, data_dir))


def creator_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's creator role (TM, TC, EM, TL, Client, Other) from the creator's job title and user type;
    one row per matching user row."""
    return views.creator_roles(_t(spark, data_dir))


def task_status_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's completion label: allocated but not completed, completed but not approved, or NULL."""
    return views.task_status_labels(_t(spark, data_dir))


def effective_done_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each task's work counts as done: its start for time reports, its done time otherwise."""
    return views.effective_done_times(_t(spark, data_dir))


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's creation and approval times cut to midnight."""
    return views.task_days(_t(spark, data_dir))


def truncate_to_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's billing month: the first day of its approval month."""
    return views.task_months(_t(spark, data_dir))


def filter_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks of the billed account (1078) that exist in the accounts table."""
    return views.account_tasks(_t(spark, data_dir))


def filter_unmanaged_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks with no project, or whose project exists and is not managed by the user."""
    return views.unmanaged_project_tasks(_t(spark, data_dir))


def filter_excluded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose type has a category outside the internal, other and reimbursement ones (5, 9, 15)."""
    return views.billable_category_tasks(_t(spark, data_dir))


def filter_approval_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks approved on or after 2024-01-01, plus every task marked not approved."""
    return views.cutoff_tasks(_t(spark, data_dir))


def filter_billable_done(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable, done tasks that carry an approval time: the work that is billed."""
    return views.billable_done_tasks(_t(spark, data_dir))


def join_task_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with their tasks and each task's project, type, category and run, plus the account's
    primary teams."""
    return views.task_dimensions(_t(spark, data_dir))


def join_user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task with its assignee, approver and creator user records; repeated user ids multiply rows."""
    return views.task_user_roles(_t(spark, data_dir))


def join_polymorphic_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's foreign key resolved to a task-list response, only when its type says so."""
    return views.task_responses(_t(spark, data_dir))


def join_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task's device list, reached through its resolved task-list response."""
    return views.task_devices(_t(spark, data_dir))


def device_listagg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task-list response's distinct devices as one sorted, comma-separated string."""
    return views.response_device_lists(_t(spark, data_dir))


def unpivot_order_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order form row as six rows, one per work type, with that type's hours, rate and fee."""
    return views.order_types(_t(spark, data_dir))


def explode_month_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-blank month serial of each order form's list, with its position and month."""
    return views.month_tokens(_t(spark, data_dir))


def month_list_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-based position of each non-blank month serial in its list (blank fields keep their places)."""
    return views.month_positions(_t(spark, data_dir))


def month_list_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly contract schedule billing at most the first 50 listed months of each form."""
    return views.capped_orders_monthly(_t(spark, data_dir))


def serial_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct month serial in the order forms with the calendar day it stands for."""
    return views.serial_days(_t(spark, data_dir))


def list_token(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of every month list, trimmed, blank fields included."""
    return views.list_tokens(_t(spark, data_dir))


def list_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of months each order form's list covers: the divisor of per-term hours."""
    return views.list_counts(_t(spark, data_dir))


def decimal_divide_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type 2 hours spread evenly over each form's months, rounded to cents."""
    return views.per_term_shares(_t(spark, data_dir))


def monthly_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each form's monthly hour allowance per work type, by its usage mode."""
    return views.monthly_allowances(_t(spark, data_dir))


def lowercase_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each task category's title case-folded, the key contracts and deliveries are matched on."""
    return views.category_match_keys(_t(spark, data_dir))


def delivered_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered billable work of the billed account per approval month and category: distinct tasks and
    hours."""
    return views.delivered_monthly_view(_t(spark, data_dir))


def join_ordered_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract months matched with delivery groups by account, month and case-folded work type; unmatched
    rows of both sides kept."""
    return views.ordered_delivered(_t(spark, data_dir))


def coalesce_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matched report rows merged into one set of columns, missing measures as zero."""
    return views.zero_filled(_t(spark, data_dir))


def derived_metric_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows with billed hours and, from them, revenue derived in one projection."""
    return views.derived_metrics(_t(spark, data_dir))


def billed_hours_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered hours split into hours the allowance covers and overage hours."""
    return views.billed_hours(_t(spark, data_dir))


def billing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Included and overage revenue of each report row."""
    return views.billed_revenue(_t(spark, data_dir))


def account_month_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's monthly bill across work types, all accounts."""
    return reports.account_month_statement(_t(spark, data_dir))


def billing_report_all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing report for every account."""
    return reports.billing_report_all_accounts(_t(spark, data_dir))


def top_accounts_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with the highest billed revenue in each month."""
    return reports.top_accounts_by_revenue(_t(spark, data_dir))


def unbilled_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered work that no contract month covers, which is billed as overage at zero revenue."""
    return reports.unbilled_work(_t(spark, data_dir))


def unused_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract months with an allowance but no matching delivered work."""
    return reports.unused_allowance(_t(spark, data_dir))


def double_billed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account months and work types contracted more than once, which bill the same work twice."""
    return reports.double_billed_months(_t(spark, data_dir))


def contract_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each account's allowance per work type delivered work used, over all months."""
    return reports.contract_utilization(_t(spark, data_dir))


def contracted_month_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's contract coverage per work type as runs of consecutive months, exposing gaps."""
    return reports.contracted_month_islands(_t(spark, data_dir))


def order_form_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order forms of one account that share contracted months, directly or through a chain, grouped."""
    return reports.order_form_overlap_groups(_t(spark, data_dir))


def delivered_hours_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable delivered tasks and hours per primary team and approval month."""
    return reports.delivered_hours_by_team(_t(spark, data_dir))


def delivered_hours_by_assignee_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billable delivered tasks and hours per assignee country and approval month."""
    return reports.delivered_hours_by_assignee_country(_t(spark, data_dir))


def creator_role_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account's delivered tasks and hours split across creator roles."""
    return reports.creator_role_mix(_t(spark, data_dir))


def order_form_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order forms the report would bill surprisingly: empty or gappy lists, unknown usage, long lists,
    repeated months, copied rows."""
    return audits.order_form_validation(_t(spark, data_dir))


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys that occur more than once and would multiply rows in the billing joins."""
    return audits.key_uniqueness_audit(_t(spark, data_dir))


def orphan_task_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Task references that point at no project, type, user, run or task-list response."""
    return audits.orphan_task_references(_t(spark, data_dir))


def overdue_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Done tasks finished after their due time, with the seconds they were late."""
    return analytics.overdue_tasks(_t(spark, data_dir))


def late_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks approved 30 or more days after they were done, per account and approval month."""
    return analytics.late_approvals(_t(spark, data_dir))


def open_task_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks and their planned hours per account and creation month."""
    return analytics.open_task_backlog(_t(spark, data_dir))


def run_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work delivered in each test run: tasks, done tasks, done hours and accounts."""
    return analytics.run_delivery_summary(_t(spark, data_dir))


def device_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and hours tested on each device."""
    return analytics.device_usage_summary(_t(spark, data_dir))


def top_device_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten device descriptions used in the most task-list responses."""
    return analytics.top_device_descriptions(_t(spark, data_dir))


def approx_distinct_tasks_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct billable tasks per account and approval month, from mergeable sketches."""
    return analytics.approx_distinct_tasks_monthly(_t(spark, data_dir))


def approval_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of the hours from done to approval, per account."""
    return analytics.approval_lag_quantiles(_t(spark, data_dir))


def task_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 95th percentile of task hours per category."""
    return analytics.task_hours_quantiles(_t(spark, data_dir))


def task_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent audit sample of billable tasks with every account represented."""
    return analytics.task_audit_sample(_t(spark, data_dir))


def hours_outlier_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks whose hours lie far from what is usual for their type (median absolute deviation)."""
    return analytics.hours_outlier_tasks(_t(spark, data_dir))


def task_hours_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted hours for every task from similar training tasks; one task in ten is held out."""
    return models.task_hours_model(_t(spark, data_dir))


def monthly_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next months' delivered billable hours per account and work type, with the allowance and expected
    overage."""
    return models.monthly_hours_forecast(_t(spark, data_dir))


def overage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk that each contracted account month and work type goes over its allowance."""
    return models.overage_risk_model(_t(spark, data_dir))


def billing_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How task versions that arrived after 2025-07-01 change the report, per account, month and work type."""
    return publish.billing_restatement(_t(spark, data_dir))


# -- invoices and explanations -----------------------------------------------------------------

def invoice_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bill by task: hours taken of the month's allowance, overage hours, and what they cost."""
    return invoices.invoice_line_items(_t(spark, data_dir))


def monthly_invoice_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly closing since February 2024 adds to the bills, corrections of earlier months included."""
    return invoices.monthly_invoice_run(_t(spark, data_dir))


def term_hours_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of their total hours contracts sold per term have used up by each of their months."""
    return invoices.term_hours_burndown(_t(spark, data_dir))


def billing_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks and hours per account by the first reason for which they are not billed."""
    return explanations.billing_exclusion_reasons(_t(spark, data_dir))


def sheet_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What loading the current workbooks would add, remove or change in the stored users and order forms."""
    return explanations.sheet_load_changes(_t(spark, data_dir))


def billing_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills that repeated users, teams, form rows or contract months change, as billed and as they should be."""
    return double_counting.billing_overstatement(_t(spark, data_dir))


def overlapping_time_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of one tester's time reports that overlap on the clock, with the time booked more than once."""
    return double_counting.overlapping_time_reports(_t(spark, data_dir))


def accrued_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue earned by done work that still waits for approval, per account, month and work type."""
    return outlook.accrued_revenue(_t(spark, data_dir))


def contract_renewal_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next monthly allowance for each contract that is about to end, with the revenue to expect."""
    return outlook.contract_renewal_proposal(_t(spark, data_dir))


# -- publishing and restatement ----------------------------------------------------------------

def billing_report_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report into a new month-partitioned table twice (a rerun) and read it back."""
    path = fresh_path(spark, "billing-report")
    report = billing_plans.billing_report(_t(spark, data_dir))
    publish.publish_report(report, path)
    publish.publish_report(report, path)
    return publish.read_published(spark, path, report.schema)
