"""Joins, roles and report stages against rows worked out by hand; all rows are made up for the tests."""

from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.operators.stage import stage_materialize
from tallybook.plans import audits, reports, views
from tallybook.schemas import TABLE_SCHEMAS
from tallybook.session import fresh_path
from tests.builders import form, tables, task
from tests.oracle import spark_rows


def user(i, **values):
    return {f.name: None for f in TABLE_SCHEMAS["sheets_users"].fields} | {"id": i} | values


USERS = [user(1, job_title="Senior Testing Manager", user_type_id=3), user(2, job_title="testing manager", user_type_id=3),
         user(3, job_title="Testing Coordinator, Engagement Manager"), user(4, job_title="Engagement Manager", user_type_id=1),
         user(5, job_title="Buyer", user_type_id=1), user(6, job_title=None, user_type_id=0),
         user(7, user_country="PT", user_type="x", job_title="a", user_type_id=2), user(7, user_country="BR", user_type="y")]
ROLES = {1: "TM", 2: "TL", 3: "TC", 4: "EM", 5: "Client", 6: "Other", 7: "Other", 99: "Other", None: "Other"}


def test_creator_roles(spark):
    tasks = [task(100 + k, 1, 101, "2024-01-10", k, created_by=creator) for k, creator in enumerate(ROLES)]
    t = tables(spark, project_tasks=tasks, sheets_users=USERS, accounts=[{"id": 1, "name": "a", "status": None, "created_at": None}],
               task_types=[{"id": 101, "task_type_category_id": 1, "name": "t"}])
    found = Counter((r.created_by, r.creator_role) for r in views.creator_roles(t).collect())
    assert found == {(creator, role): 2 if creator == 7 else 1 for creator, role in ROLES.items()}
    mix = {r.creator_role: (r.tasks, r.hours) for r in reports.creator_role_mix(t).collect()}
    # The user listed twice counts the hours of task 106 twice.
    assert mix == {"TM": (1, D(0)), "TL": (1, D(1)), "TC": (1, D(2)), "EM": (1, D(3)), "Client": (1, D(4)), "Other": (4, D(5 + 6 + 6 + 7 + 8))}


def test_user_roles_and_dimensions(spark):
    tasks = [task(1, 10, 101, "2024-01-10", 1, assigned_to_user_id=7, approved_by=5, created_by=1, project_id=3, test_cycle_id=8),
             task(2, 10, 999, "2024-01-10", 1), task(3, 77, 101, "2024-01-10", 1)]
    accounts = [{"id": i, "name": "a", "status": None, "created_at": None} for i in (10, 11)]
    t = tables(spark, project_tasks=[*tasks, tasks[0]], sheets_users=USERS, accounts=accounts,
               projects=[{"id": 3, "account_id": 10, "name": "p", "managed_by_user": 1}], task_types=[{"id": 101, "task_type_category_id": 4, "name": "t"}],
               task_type_categories=[{"id": 4, "title": "Type 4"}], runs=[{"id": 8, "name": "r", "start_date": None, "end_date": None}],
               primary_tms=[{"account_id": 10, "team_name": "x"}, {"account_id": 10, "team_name": "y"}, {"account_id": 11, "team_name": None}])
    assert Counter(tuple(r) for r in views.task_user_roles(t).collect()) == {
        (1, "PT", "x", None, "Senior Testing Manager", 3): 1, (1, "BR", "y", None, "Senior Testing Manager", 3): 1,
        (2, None, None, None, None, None): 1, (3, None, None, None, None, None): 1}
    assert Counter(tuple(r) for r in views.task_dimensions(t).collect()) == {
        **{(10, 1, 1, 4, "Type 4", None, None, team): 1 for team in "xy"}, **{(10, 2, None, None, None, None, None, team): 1 for team in "xy"},
        (11, None, None, None, None, None, None, None): 1}


def test_matching_and_zero_fill(spark):
    t = tables(spark, project_tasks=[task(1, 1078, 101, "2024-01-10", 3), task(2, 1078, 102, "2024-01-11", 4)],
               accounts=[{"id": 1078, "name": "a", "status": None, "created_at": None}],
               task_types=[{"id": 101, "task_type_category_id": 1, "name": "t"}, {"id": 102, "task_type_category_id": 2, "name": "u"}],
               task_type_categories=[{"id": 1, "title": "TYPE 1"}, {"id": 2, "title": "Type 2 "}],
               sheets_order_forms=[form(1078, 5, "45292", "Monthly", type_1_hours_included=10, type_1_rate=7)])
    both = {(r.order_type, r.task_type_category, r.hours_included_monthly, r.delivered_hours) for r in views.ordered_delivered(t).collect()}
    assert both == {("Type 1", "TYPE 1", D(10), D(3)), (None, "Type 2 ", None, D(4)), *((f"Type {k}", None, None, None) for k in "X2345")}
    filled = {r.task_type: tuple(r)[3:] for r in views.zero_filled(t).collect()}
    assert filled == {"Type 1": ("Monthly", D(10), D(7), D(0), D(3), 1), "Type 2 ": ("", D(0), D(0), D(0), D(4), 1),
                      **{f"Type {k}": ("Monthly", D(0), D(0), D(0), D(0), 0) for k in "X2345"}}


def test_fields_of_tabs_are_blank(spark):
    t = tables(spark, sheets_order_forms=[form(1, 1, "45292,\t", "Monthly"), form(1, 2, "\t", "Monthly"), form(1, 3, " 45292,\t,45323", "Monthly")])
    assert {r.token for r in views.serial_days(t).collect()} == {"45292", "45323"}
    assert {(r.order_form_id, r.problem) for r in audits.order_form_validation(t).collect()} == {(2, "no_months"), (3, "blank_field")}


@pytest.fixture
def changing(spark, sf001):
    """A copy of the tables whose tasks can be written again with twice the hours."""
    folder = fresh_path(spark, "changing")
    for name in TABLE_SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    tasks = spark.read.parquet(f"{sf001}/project_tasks.parquet")
    doubled = tasks.withColumn("hours", (F.col("hours") * 2).cast("decimal(10,2)"))
    return folder, lambda: doubled.write.mode("overwrite").parquet(f"{folder}/project_tasks.parquet")


def test_no_query_answers_from_an_earlier_stage(spark, changing):
    folder, double = changing
    names = ["delivered_monthly", "join_ordered_delivered", "coalesce_zero_fill", "derived_metric_chain", "billed_hours_split", "billing_revenue",
             "billing_restatement", "billing_report"]
    jobs.billing_report(spark, folder).count()
    before = {name: spark_rows(getattr(jobs, name)(spark, folder)) for name in names}
    double()
    after = {name: spark_rows(getattr(jobs, name)(spark, folder)) for name in names}
    spark.catalog.clearCache()
    for name in names:
        assert after[name] != before[name] and after[name] == spark_rows(getattr(jobs, name)(spark, folder)), name


def test_a_stage_made_again_releases_the_earlier_one(spark):
    first = stage_materialize(spark.range(3), "numbers")
    assert first.count() == 3 and first.storageLevel.useMemory
    second = stage_materialize(spark.range(4), "numbers")
    assert spark.table("numbers").count() == 4 and second.storageLevel.useMemory and not first.storageLevel.useMemory
    spark.catalog.dropTempView("numbers")
