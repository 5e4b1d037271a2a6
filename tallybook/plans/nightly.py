"""The scheduled billing run: from spreadsheets to the published report, in tables that keep their names."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tallybook.plans.billing import billing_report_from
from tallybook.plans.delivery import delivered_monthly, delivered_work
from tallybook.plans.ingest import sheet_records, sheet_table
from tallybook.plans.orders import orders_monthly
from tallybook.schemas import DEFAULT_ACCOUNTS, DEFAULT_CUTOFF, EXCLUDED_CATEGORIES, ORDER_FORM_SCHEMA, USERS_SCHEMA
from tallybook.sources.catalog import Load, drop_table, point_table, write_rows
from tallybook.sources.tables import Tables

#: What a run writes, each as ``<prefix><name>``.
RUN_TABLES = ("users", "order_forms", "delivered_work", "billing_report")


def billing_run(t: Tables, root: str, prefix: str = "billing_", account_ids: Iterable[int] | None = DEFAULT_ACCOUNTS,
                cutoff: str | None = DEFAULT_CUTOFF, excluded: Iterable[int] = EXCLUDED_CATEGORIES,
                max_months: int | None = None) -> DataFrame:
    """Ingest the workbooks (``t.sheet_rows``), bill with them, and replace all tables of the last run together.

    Each step reads what the step before it wrote. The tables change only once everything is written, so a run that
    fails anywhere leaves all of them as they were. ``prefix`` may name a database; tables keep their names for as long
    as the session's catalog does, which on a cluster is the metastore. Returns the report table.
    """
    spark = t.spark
    ranges, records = sheet_records(t.sheet_rows)
    ranges.count()  # validates every tab
    done: list[tuple[Load, str]] = []

    def written(name: str, df: DataFrame, schema=None) -> DataFrame:
        load = Load(df, prefix + name, schema or df.schema, os.path.join(root, name))
        done.append((load, write_rows(load)))
        return spark.read.schema(load.schema).parquet(done[-1][1])

    users = written("users", sheet_table(records, "Users"), USERS_SCHEMA)
    forms = written("order_forms", sheet_table(records, "Order Form"), ORDER_FORM_SCHEMA)
    work = written("delivered_work", delivered_work(t.with_tables(sheets_users=users), account_ids, cutoff, excluded))
    months = orders_monthly(forms.where("account_id IS NOT NULL"), max_months=max_months)
    written("billing_report", billing_report_from(months, delivered_monthly(work)))
    for load, folder in done:
        point_table(spark, load, folder)
    return spark.table(prefix + "billing_report")


def drop_run(spark: SparkSession, prefix: str = "billing_") -> None:
    """Roll back: drop the tables of the billing run; absent ones are not an error. Their files stay."""
    for name in RUN_TABLES:
        drop_table(spark, prefix + name)
