"""Scheduled runs into tables that keep their names: replaced together, kept when a run fails, dropped on rollback."""

import pytest
from pyspark.sql import functions as F

from tallybook import __main__ as command
from tallybook import jobs
from tallybook.plans.nightly import RUN_TABLES, billing_run, drop_run
from tallybook.session import fresh_path, fresh_suffix
from tallybook.sources.tables import Tables
from tests.oracle import spark_rows


def test_second_run_replaces_the_first_and_a_failed_one_changes_nothing(spark, sf001):
    t, root, prefix = Tables(spark, sf001), fresh_path(spark, "runs"), f"run_{fresh_suffix()}_"
    early = t.with_tables(project_tasks=t.project_tasks.where("updated_at < TIMESTAMP_NTZ '2025-07-01 00:00:00'"))
    first = spark_rows(billing_run(early, root, prefix))
    report = billing_run(t, root, prefix)
    assert spark_rows(report) == spark_rows(jobs.billing_report_from_sheets(spark, sf001)) != first
    before = {name: spark_rows(spark.table(prefix + name)) for name in RUN_TABLES}
    broken = t.with_tables(primary_tms=t.primary_tms.withColumn("team_name", F.raise_error(F.lit("stopped on purpose")).cast("string")))
    with pytest.raises(Exception, match="stopped on purpose"):
        billing_run(broken, root, prefix, account_ids=None)
    assert {name: spark_rows(spark.table(prefix + name)) for name in RUN_TABLES} == before
    drop_run(spark, prefix)
    drop_run(spark, prefix)  # absent tables are not an error
    assert not any(spark.catalog.tableExists(prefix + name) for name in RUN_TABLES)


def test_sheet_ingest_replaces_what_it_loaded_before(spark, odd, sf001):
    jobs.sheet_ingest(spark, sf001)
    jobs.sheet_ingest(spark, odd)
    loaded = spark.table("sheets_users_loaded").count()
    assert loaded == sum(r.records for r in jobs.sheet_ingest(spark, odd).where("tab = 'Users'").collect()) == spark.table("sheets_users_loaded").count()


def test_run_parameters_reach_the_report(spark, sf001):
    args, parameters = command.parse(["billing_report", sf001, "/out", "--accounts", "all", "--cutoff=2025-01-01", "--excluded", "5", "--max-months", "3"])
    assert args.job == "billing_report" and parameters == {"account_ids": None, "cutoff": "2025-01-01", "excluded": (5,), "max_months": 3}
    rows, default = jobs.billing_report(spark, sf001, **parameters).collect(), jobs.billing_report(spark, sf001).collect()
    assert len({r.account_id for r in rows if r.tasks_delivered}) > len({r.account_id for r in default if r.tasks_delivered}) == 1

    def early(found):  # only unapproved work that carries an approval time passes the later cutoff
        return sum(r.tasks_delivered for r in found if r.account_id == 1078 and r.month.year == 2024)

    assert early(rows) < early(default) / 5
    with pytest.raises(SystemExit):
        command.parse(["orders_monthly", sf001, "/out", "--accounts", "1"])
