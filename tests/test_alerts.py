"""Allowance alerts equal the reference whatever the order of arrival, and a replayed batch changes nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tallybook.sources.tables import Tables
from tallybook.streaming.alerts import OVERAGE_ALERTS_SQL, OverageAlerts, overage_alerts
from tests.builders import form, tables, task
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_match_reference_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    t = Tables(spark, folder)
    assert assert_same(overage_alerts(t.project_tasks, t), folder, OVERAGE_ALERTS_SQL) > 10


def test_late_versions_revise_alerts(spark):
    # Made up: 45292 is 2024-01-01; two tasks pass the 5 hours, until a late version says that the first was shorter by then.
    dims = dict(accounts=[{"id": 1, "name": "made up", "status": None, "created_at": None}],
                task_types=[{"id": 5, "task_type_category_id": 7, "name": "made up"}], task_type_categories=[{"id": 7, "title": "TYPE 1"}],
                sheets_order_forms=[form(1, 10, "45292", "Monthly", type_1_hours_included=5)])
    versions = [task(1, 1, 5, "2024-01-02T00:00:00", 4), task(2, 1, 5, "2024-01-05T00:00:00", 3), task(1, 1, 5, "2024-01-03T00:00:00", 1),
                task(3, 1, 5, "2024-01-09T00:00:00", 2)]
    t = tables(spark, project_tasks=versions, **dims)
    alerts = OverageAlerts(spark, tempfile.mkdtemp(prefix="alerts-"), t)

    def after(batch: int, *rows: int) -> list:
        alerts.apply(tables(spark, project_tasks=[versions[k] for k in rows]).project_tasks, batch)
        return [(r.alerted_at.day, float(r.used_hours)) for r in alerts.read().collect()]

    assert after(0, 0) == []
    assert after(1, 1, 1) == [(5, 7.0)]
    assert after(2, 2) == []
    assert after(3, 3) == after(3, 3) == [(9, 6.0)]
    assert alerts.read().select(F.col("order_form_id")).first()[0] == 10
