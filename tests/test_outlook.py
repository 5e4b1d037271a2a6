"""Renewal proposals and overlap blocks over made-up contracts and time reports."""

import datetime
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from tallybook.plans.double_counting import merge_overlaps
from tallybook.plans.outlook import contract_renewal_proposal
from tests.builders import form, task, tables


def test_renewal_covers_most_months(spark):
    # 45292 is 2024-01-01; the second form is renewed by the third, whose months all lie after the date of the proposal.
    months = "45292,45323,45352,45383,45413"
    t = tables(
        spark, accounts=[{"id": a, "name": "made up", "status": None, "created_at": None} for a in (1, 2)],
        task_types=[{"id": 5, "task_type_category_id": 7, "name": "made up"}], task_type_categories=[{"id": 7, "title": "type 1"}],
        sheets_order_forms=[form(1, 10, months, "Monthly", type_1_hours_included=4, type_1_rate=100, type_1_overage_fee=150)] * 2 + [
            form(2, 20, months, "Monthly", type_1_hours_included=4), form(2, 21, "45689", "Monthly", type_1_hours_included=4)],
        project_tasks=[task(k, 1, 5, f"2024-0{m}-10T00:00:00", hours) for k, (m, hours) in enumerate([(1, 3), (2, 6.5), (3, 5), (5, 20)])])
    rows = contract_renewal_proposal(t, as_of="2024-06-15").collect()
    # History: 0, 3, 5, 6.5 and 20 hours; 7 hours are enough in four of the five months.
    assert [r.asDict() for r in rows] == [{
        "account_id": 1, "order_form_id": 10, "order_type": "Type 1", "hours_usage": "Monthly", "last_month": datetime.date(2024, 5, 1),
        "months_used": 5, "average_hours": D("6.90"), "current_allowance": D("4.00"), "proposed_allowance": D("7.00"),
        "current_revenue": D("885.00"), "proposed_revenue": D("820.00")}]
    assert contract_renewal_proposal(t, as_of="2023-06-15").count() == 0


def test_merged_overlaps_equal_a_sweep(spark):
    rng = random.Random(5)
    spans = [(g, s, s + rng.randint(1, 6)) for g in range(4) for s in (rng.randint(0, 60) for _ in range(15))]
    expected = set()
    for g in range(4):
        block = end = None
        for _, s, e in sorted(x for x in spans if x[0] == g):
            block, end = (s, e) if end is None or s >= end else (block, max(end, e))
            expected.add((g, s, e, block))
    found = merge_overlaps(spark.createDataFrame(spans, "user long, start long, end long"), "user").select("user", "start", "end", F.col("block"))
    assert {tuple(r) for r in found.collect()} == expected and len({x[3] for x in expected}) > 8
