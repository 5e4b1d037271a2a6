"""Physical-plan checks: the jobs stay in JVM operators and never pair rows wholesale."""

import contextlib
import io
import os

import pytest

from tallybook import jobs
from tallybook.plans.orders import orders_monthly
from tallybook.sources.tables import Tables

# Jobs planned from the given tables alone (no writes while planning).
PLANNED = [
    "billing_report", "delivered_work", "orders_monthly", "task_projection", "creator_role", "join_task_dimensions",
    "join_user_roles", "join_device_rollup", "device_listagg", "month_list_cap", "delivered_monthly",
    "account_month_statement", "top_accounts_by_revenue", "unbilled_work", "unused_allowance",
    "double_billed_months", "contract_utilization", "contracted_month_islands", "delivered_hours_by_team",
    "delivered_hours_by_assignee_country", "creator_role_mix", "order_form_validation", "key_uniqueness_audit",
    "orphan_task_references", "overdue_tasks", "open_task_backlog", "run_delivery_summary",
    "device_usage_summary", "approx_distinct_tasks_monthly", "approval_lag_quantiles", "task_hours_quantiles",
    "task_audit_sample", "hours_outlier_tasks", "task_hours_model", "monthly_hours_forecast",
    "overage_risk_model", "billing_restatement", "sheet_header_locate", "sheet_header_promote",
    "sheet_schema_conform", "sheet_schema_drift", "column_name_sanitize",
]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_udf_or_pairing(spark, small, name):
    plan = physical_plan(getattr(jobs, name)(spark, small))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
               "BroadcastNestedLoopJoin"):
        assert op not in plan, f"{name} plans {op}"


def test_order_forms_scanned_once(spark, small):
    plan = physical_plan(orders_monthly(Tables(spark, small).sheets_order_forms))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 1 and "Exchange" not in plan


def test_report_prunes_task_columns(spark, small):
    plan = physical_plan(jobs.billing_report(spark, small))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "updated_at" in line]
    assert scan and "title" not in scan[0]


@pytest.fixture
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    spark.catalog.clearCache()  # stages cached by earlier tests were planned with broadcasts
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", ["top_accounts_by_revenue", "account_month_statement"])
def test_rank_limits_apply_before_the_shuffle(spark, small, name):
    plan = physical_plan(getattr(jobs, name)(spark, small))
    tree = [line for line in plan.splitlines() if not line.startswith("(")]
    assert sum("WindowGroupLimit" in line for line in tree) >= 2


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    spark.catalog.clearCache()
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)
    spark.catalog.clearCache()


@pytest.mark.parametrize("name", ["account_month_statement", "billing_report_all_accounts", "top_accounts_by_revenue", "contract_utilization",
                                  "unbilled_work", "unused_allowance", "delivered_hours_by_team", "delivered_hours_by_assignee_country",
                                  "creator_role_mix"])
def test_reports_read_no_runs_or_devices(spark, small, name):
    plan = physical_plan(getattr(jobs, name)(spark, small))
    assert "runs.parquet" not in plan and "task_list_response" not in plan
