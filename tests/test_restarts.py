"""Stored tables after stops, failed loads and repeated exports, on rows made up for the tests."""

import datetime
import os

import pytest
from pyspark.sql import types as T

from tallybook.plans.models import monthly_hours_forecast, overage_risk_model
from tallybook.session import fresh_path
from tallybook.streaming.sheets import WorkbookTables, start_sheet_stream
from tallybook.streaming.upsert import KeyedTable
from tests.builders import form, tables, task

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("updated_at", T.LongType()), T.StructField("v", T.StringType())])


def test_interrupted_merge_keeps_stored_rows(spark):
    table = KeyedTable(spark, fresh_path(spark, "keyed"), SCHEMA)
    table.merge(spark.createDataFrame([(1, 1, "a"), (2, 5, "b")], SCHEMA), 0)
    half = spark.createDataFrame([(1, 2, "c")], SCHEMA)
    table.merge(half, 1)  # as if the batch had stopped half-way
    table.merge(half.union(spark.createDataFrame([(2, 4, "old"), (3, 1, "d")], SCHEMA)), 1)
    want = {(1, 2, "c"), (2, 5, "b"), (3, 1, "d")}
    assert {tuple(r) for r in table.read().collect()} == want
    small = table.compact(fresh_path(spark, "keyed"))
    assert small.versions().count() == 3 and {tuple(r) for r in small.read().collect()} == want


def test_newest_export_of_a_workbook_is_loaded_once(spark):
    root = fresh_path(spark, "exports")
    for n, users in enumerate([["1", "2"], ["3"]]):
        rows = [("book", "Users", 0, ["ID"]), *(("book", "Users", k + 1, [u]) for k, u in enumerate(users)), ("book", "Order Form", 0, ["Account ID"])]
        grid = spark.createDataFrame(rows, "workbook string, tab string, row_idx int, cells array<string>")
        grid.coalesce(1).write.mode("append").parquet(os.path.join(root, "in"))
    stored = WorkbookTables(spark, os.path.join(root, "tables"))
    start_sheet_stream(spark, os.path.join(root, "in"), stored, os.path.join(root, "cp")).awaitTermination()
    assert [r.id for r in stored.table("sheets_users").collect()] == [3]


def _export(spark, folder, *tabs):
    """One file with the given (tab, first row, rows) of a made-up workbook."""
    rows = [("book", tab, first + k, [cell]) for tab, first, cells in tabs for k, cell in enumerate(cells)]
    spark.createDataFrame(rows, "workbook string, tab string, row_idx int, cells array<string>").coalesce(1).write.mode("append").parquet(folder)


def test_tabs_of_a_workbook_may_arrive_in_files_of_their_own(spark):
    root = fresh_path(spark, "tabs-apart")
    source, stored = os.path.join(root, "in"), WorkbookTables(spark, os.path.join(root, "tables"))

    def arrive(*files):
        for tabs in files:
            _export(spark, source, *tabs)
        start_sheet_stream(spark, source, stored, os.path.join(root, "cp")).awaitTermination()
        return sorted(r.id for r in stored.table("sheets_users").collect()), sorted(r.account_id for r in stored.table("sheets_order_forms").collect())

    assert arrive([("Users", 0, ["ID", "1", "2"])], [("Order Form", 0, ["Account ID", "7"])]) == ([1, 2], [7])
    assert arrive([("Order Form", 0, ["Account ID", "8", "9"])]) == ([1, 2], [8, 9])
    assert arrive([("Users", 0, ["ID"])]) == ([], [8, 9])
    assert {(r.tab, r.records) for r in stored.summary().collect()} == {("Users", 0), ("Order Form", 2)}


def test_many_workbooks_do_not_need_a_folder_each(spark):
    # Made-up workbooks; the second arrival exports some of them again, with other records.
    root = fresh_path(spark, "many-workbooks")
    source, stored = os.path.join(root, "in"), WorkbookTables(spark, os.path.join(root, "tables"))
    for books, user in ((60, 1), (20, 2)):
        rows = [(f"book {b}", tab, k, [cell]) for b in range(books) for tab, cells in (("Users", ["ID", str(user)]), ("Order Form", ["Account ID"]))
                for k, cell in enumerate(cells)]
        spark.createDataFrame(rows, "workbook string, tab string, row_idx int, cells array<string>").coalesce(1).write.mode("append").parquet(source)
        start_sheet_stream(spark, source, stored, os.path.join(root, "cp")).awaitTermination()
    assert sorted(r.id for r in stored.table("sheets_users").collect()) == [1] * 40 + [2] * 20
    for name in ("sheets_users", "sheets_order_forms", "ingest_summary"):
        assert len([f for f in os.listdir(stored.path(name)) if f[0] != "." and f != "_SUCCESS"]) == 2


def test_a_tab_in_pieces_fails_instead_of_losing_rows(spark):
    root = fresh_path(spark, "pieces")
    _export(spark, os.path.join(root, "in"), ("Users", 2, ["2", "3"]))
    _export(spark, os.path.join(root, "in"), ("Users", 0, ["ID", "1"]))
    stored = WorkbookTables(spark, os.path.join(root, "tables"))
    with pytest.raises(Exception, match="tab 'Users' of workbook 'book' is split over several files"):
        start_sheet_stream(spark, os.path.join(root, "in"), stored, os.path.join(root, "cp")).awaitTermination()


def test_forecast_starts_after_the_last_complete_month(spark):
    days = [datetime.date(2024, m, 10).isoformat() for m in range(1, 13)]
    tasks = [task(i, 7, 101, day, 20) for i, day in enumerate(days)] + [task(99, 7, 101, "2025-02-10", 0.5)]
    t = tables(spark, project_tasks=tasks, accounts=[{"id": 7, "name": "a", "status": "active", "created_at": None}], task_types=[{"id": 101, "task_type_category_id": 1, "name": "t"}],
               task_type_categories=[{"id": 1, "title": "Type 1"}], sheets_order_forms=[form(7, 1, "46113", "Monthly", type_1_hours_included=5)])
    ahead = {r.forecast_month.isoformat(): r.forecast_hours for r in monthly_hours_forecast(t).collect()}
    assert ahead == {"2025-01-01": 20, "2025-02-01": 20, "2025-03-01": 20}
    risk = overage_risk_model(t).collect()  # a contract month in 2026, beyond all delivered work
    assert [r.expected_hours for r in risk] == [20] and risk[0].risk_score > 0.9
