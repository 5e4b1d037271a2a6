"""Hand-derived billing cases: the month-list rules and a one-account report with variations."""

import pytest
from pyspark.sql import functions as F

from tallybook.functions.months import list_count
from tallybook.operators.contracts import explode_month_list
from tests.builders import form, tables, task

MONTH_LISTS = [
    ("45292,45323", 2, ["2024-01", "2024-02"]),
    ("45292, 45323", 2, ["2024-01", "2024-02"]),
    ("45292,45323,", 2, ["2024-01", "2024-02"]),
    ("45292,45323, ", 3, ["2024-01", "2024-02"]),
    (",45292", 1, ["2024-01"]),
    ("45292,,45352", 3, ["2024-01", "2024-03"]),
    ("45292,45306", 2, ["2024-01", "2024-01"]),
    (",", 1, []),
    ("", 0, []),
    (None, 0, []),
]


@pytest.mark.parametrize("months,count,emitted", MONTH_LISTS)
def test_month_list_rules(spark, months, count, emitted):
    df = spark.createDataFrame([(1, months)], "order_form_id long, lookup_months string")
    assert df.select(list_count(F.col("lookup_months"))).first()[0] == count
    got = [r.order_month.strftime("%Y-%m") for r in
           explode_month_list(df, keep=["order_form_id"]).orderBy("position").collect()]
    assert got == emitted


def test_non_integer_month_token_fails(spark):
    df = spark.createDataFrame([(1, "abc")], "order_form_id long, lookup_months string")
    with pytest.raises(Exception, match="not an integer: 'abc'"):
        explode_month_list(df, keep=["order_form_id"]).collect()


ACCOUNT = 1078
# Categories: 1 'Type 1', 2 'type 1', 3 'Type 3', 4 'Type 2'; task type 100 + n has category n.
CATEGORIES = [{"id": 1, "title": "Type 1"}, {"id": 2, "title": "type 1"}, {"id": 3, "title": "Type 3"},
              {"id": 4, "title": "Type 2"}]
TYPES = [{"id": 100 + c["id"], "task_type_category_id": c["id"], "name": f"t{c['id']}"} for c in CATEGORIES]
FORM_1 = form(ACCOUNT, 1, "45292,45323", "Monthly", type_1_hours_included=10, type_1_rate=100, type_1_overage_fee=150,
              type_3_hours_included=5, type_3_overage_fee=40)
FORM_2 = form(ACCOUNT, 2, "45352,45383,45413", "Per term", type_2_hours_included=100, type_2_rate=80,
              type_2_overage_fee=120)
TASKS = [
    task(1, ACCOUNT, 101, "2024-01-10", 8), task(2, ACCOUNT, 101, "2024-01-11", 4.5), task(3, ACCOUNT, 103, "2024-01-12", 7),
    task(4, ACCOUNT, 102, "2024-02-10", 4), task(5, ACCOUNT, 104, "2024-03-10", 40), task(6, ACCOUNT, 101, "2024-06-10", 3),
]


def nonzero(rows):
    out = {}
    for r in rows:
        if any(v not in (0, None) for v in (r.hours_included_monthly, r.rate, r.overage_fee, r.hours_delivered)):
            out.setdefault((r.month.strftime("%Y-%m"), r.task_type), []).append(
                (r.hours_included_monthly, r.rate, r.overage_fee, r.hours_delivered, r.tasks_delivered,
                 r.included_hours_billed, r.overage_hours_billed, r.included_revenue, r.overage_revenue))
    return out
