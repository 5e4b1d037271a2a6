"""Jobs whose output is approximate, sampled or learned, checked against exact computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tallybook import jobs
from tallybook.operators.versions import current_tasks
from tallybook.sources.tables import Tables
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(path)
    return path


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - target) <= tol for r in ranks)


def test_hours_model_beats_type_median_baseline(spark, data):
    t = Tables(spark, data)
    tasks = current_tasks(t.project_tasks).select("id", "task_type_id", "hours")
    pred = jobs.task_hours_model(spark, data)
    assert pred.count() == tasks.count() and pred.where("predicted_hours < 0").count() == 0
    train = tasks.where("id % 10 != 0 AND hours IS NOT NULL")
    per_type = train.groupBy("task_type_id").agg(F.median("hours").alias("base"))
    overall = train.select(F.median("hours")).first()[0]
    held = (tasks.where("id % 10 = 0 AND hours IS NOT NULL").join(pred, tasks.id == pred.task_id)
            .join(per_type, "task_type_id", "left"))
    m = held.select(F.avg(F.abs(F.col("hours") - F.col("predicted_hours"))).alias("model"),
                    F.avg(F.abs(F.col("hours") - F.coalesce("base", F.lit(overall)))).alias("base")).first()
    assert m.model <= 1.05 * float(m.base)
    assert pred.where("is_holdout").count() == tasks.where("id % 10 = 0").count()


def test_forecast_and_risk_are_well_formed(spark, data):
    f = jobs.monthly_hours_forecast(spark, data)
    assert f.where("forecast_hours < 0 OR expected_overage < 0").count() == 0
    r = jobs.overage_risk_model(spark, data)
    assert r.where("risk_score < 0 OR risk_score > 1 OR risk_score IS NULL").count() == 0


def test_overlap_groups_match_union_find(spark, data):
    """Connected components checked against a plain union-find over the same month sets."""
    rows = duck(data).execute("""
        SELECT DISTINCT account_id, order_form_id,
               date_trunc('month', DATE '1899-12-30' + CAST(trim(tok) AS INTEGER)) AS m
        FROM sheets_order_forms, unnest(string_split(lookup_months, ',')) AS u(tok)
        WHERE trim(tok) <> ''""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    hubs = {}
    for a, f, m in rows:
        find(f)
        if (a, m) in hubs:
            ra, rb = find(hubs[(a, m)]), find(f)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            hubs[(a, m)] = f
    members = {}
    for f in parent:
        members.setdefault(find(f), []).append(f)
    want = {f: (min(ms), len(ms)) for ms in members.values() for f in ms}
    got = {r.order_form_id: (r.group_id, r.group_size) for r in jobs.order_form_overlap_groups(spark, data).collect()}
    assert got == want


def test_overage_risk_separates_months_that_went_over(spark, data):
    """Scored from earlier months only, contract months that did go over score higher on average."""
    from tallybook.plans.reports import all_accounts_report

    report = all_accounts_report(Tables(spark, data)).where("hours_included_monthly > 0").select(
        "account_id", F.col("month").alias("order_month"), F.lower("task_type").alias("k"), "hours_included_monthly",
        (F.col("overage_hours_billed") > 0).alias("over")).distinct()
    risk = jobs.overage_risk_model(spark, data).withColumn("k", F.lower("order_type"))
    means = dict(risk.join(report, ["account_id", "order_month", "k", "hours_included_monthly"])
                 .groupBy("over").agg(F.avg("risk_score")).collect())
    assert means[True] > means[False] + 0.2
