"""Latest-version selection: the filtered route equals filtering the plain route."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybook.operators.versions import latest_versions, latest_versions_where
from tests.oracle import spark_rows

SCHEMA = "id long, updated_at timestamp_ntz, account_id long, flag int"
BASE = datetime.datetime(2024, 1, 1)

versions = st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(1, 3), st.one_of(st.none(), st.integers(0, 1)))


@settings(max_examples=25, deadline=None)
@given(st.lists(versions, min_size=1, max_size=40), st.integers(1, 30))
def test_filtered_route_equals_filter_after(spark, rows, hot_copies):
    # Rows equal in id and update time are copies; versions of a task may differ in anything else.
    table = {}
    for task, v, account, flag in rows:
        table.setdefault((task, v), (task, BASE + datetime.timedelta(days=v), account, flag))
    data = list(table.values())
    data += [data[0]] * hot_copies  # one version copied many times: a hot group of copies
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    pred = (F.col("account_id") == 1) & (F.coalesce(F.col("flag"), F.lit(0)) == 0)
    want = latest_versions(df).where(pred)
    got = latest_versions_where(df, pred)
    assert spark_rows(got) == spark_rows(want)
