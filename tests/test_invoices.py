"""Invoices add up to the bills, closing by closing; load changes equal a comparison row by row."""

import datetime

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.plans import explanations
from tallybook.plans.invoices_sql import statement_known_before
from tallybook.sources.tables import Tables
from tests.oracle import duck, spark_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_each_closing_invoices_what_its_statement_adds(spark, tables, request):
    folder = request.getfixturevalue(tables)
    con = duck(folder)
    last = con.sql("SELECT max(updated_at) FROM project_tasks").fetchall()[0][0]
    closing, before, expected = datetime.date(2024, 2, 1), {}, {}
    while True:
        rows = con.sql(f"SELECT account_id, month, hours_delivered, total_revenue FROM ({statement_known_before(closing.isoformat())}) s").fetchall()
        now = {r[:2]: r[2:] for r in rows}
        previous = (closing - datetime.timedelta(days=1)).replace(day=1)
        for key in before.keys() | now.keys():
            change = tuple(a - b for a, b in zip(now.get(key, (0, 0)), before.get(key, (0, 0))))
            if any(change):
                ended = (key[1] + datetime.timedelta(days=32)).replace(day=1)
                expected[closing, *key] = (*change, closing.isoformat() > "2024-02-01" and ended <= previous)
        if datetime.datetime.combine(closing, datetime.time()) > last:
            break
        before, closing = now, (closing + datetime.timedelta(days=32)).replace(day=1)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.monthly_invoice_run(spark, folder).collect()}
    assert found == expected and len(found) > 20


def test_line_items_add_up_to_the_report(spark, sf001):
    sums = ["included_revenue", "overage_revenue"]
    items = jobs.invoice_line_items(spark, sf001).groupBy("account_id", "month", F.lower("task_type_category").alias("type")).agg(
        F.sum("included_hours"), F.sum("overage_hours"), *map(F.sum, sums))
    report = jobs.billing_report_all_accounts(spark, sf001).where("tasks_delivered > 0").groupBy("account_id", "month", F.lower("task_type").alias("type")).agg(
        F.sum("included_hours_billed"), F.sum("overage_hours_billed"), *map(F.sum, sums))
    assert spark_rows(items) == spark_rows(report)


def test_a_table_does_not_differ_from_itself(spark, odd):
    users = Tables(spark, odd).sheets_users
    assert explanations.table_changes(users, users.union(users), "id", "users").count() == 0
    # Made up: the same values in every column, paired up in another way.
    old, new = (spark.createDataFrame([(1, "a", x), (1, "b", y)], "id int, p string, q string") for x, y in ("cd", "dc"))
    assert [tuple(r) for r in explanations.table_changes(old, new, "id", "t").collect()] == [("t", 1, "changed", [])]
