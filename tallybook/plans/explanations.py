"""Explaining bills before and after they are made: work that is missing, and what a sheet load would change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.operators.joins import left_join_nullable
from tallybook.operators.versions import current_tasks
from tallybook.plans.ingest import sheet_records, sheet_table
from tallybook.schemas import DEFAULT_CUTOFF, EXCLUDED_CATEGORIES, SUM_HOURS
from tallybook.sources.tables import Tables


def billing_exclusion_reasons(t: Tables, cutoff: str = DEFAULT_CUTOFF, excluded=EXCLUDED_CATEGORIES) -> DataFrame:
    """Tasks and hours per account by the first rule that keeps them off the bill, ``billed`` if none does."""
    tasks = current_tasks(t.project_tasks.select("id", "account_id", "project_id", "task_type_id", "approved_at", "is_approved", "is_billable",
                                                 "is_done", "hours", "updated_at"))
    known = t.accounts.select(F.col("id").alias("_account"))
    free = t.projects.where("managed_by_user = 0").select(F.col("id").alias("_project"))
    types = t.task_types.select(F.col("id").alias("_type"), F.col("task_type_category_id").alias("_category"))
    joined = tasks.join(known, F.col("account_id") == F.col("_account"), "left")
    joined = left_join_nullable(left_join_nullable(joined, free, "project_id", "_project"), types, "task_type_id", "_type")

    def is_not(flag: str, value: int):
        return ~F.col(flag).eqNullSafe(F.lit(value))

    too_early = (F.col("approved_at") < F.lit(cutoff).cast("timestamp_ntz")) & is_not("is_approved", 0)
    rules = [("unknown_account", F.col("_account").isNull()),
             ("managed_project", F.col("project_id").isNotNull() & F.col("_project").isNull()),
             ("no_category", F.col("_category").isNull()), ("excluded_category", F.col("_category").isin(list(excluded))),
             ("not_approved", F.col("approved_at").isNull()), ("before_cutoff", too_early),
             ("not_billable", is_not("is_billable", 1)), ("not_done", is_not("is_done", 1))]
    reason = F.coalesce(*(F.when(holds, F.lit(name)) for name, holds in rules), F.lit("billed"))
    return joined.groupBy("account_id", reason.alias("reason")).agg(
        F.count("*").alias("tasks"), F.coalesce(F.sum("hours"), F.lit(0)).cast(SUM_HOURS).alias("hours"))


def table_changes(stored: DataFrame, new: DataFrame, key: str, name: str) -> DataFrame:
    """How ``new`` differs from ``stored`` by ``key``: added, removed or changed, and which columns changed.

    Rows are compared as sets, so copies and order do not matter, and null equals null. Every value, and every row as a
    whole, is looked up on the other side by an aggregation; rows of a key never gather in one place.
    """
    sides = stored.withColumn("_new", F.lit(False)).unionByName(new.where(F.col(key).isNotNull()).withColumn("_new", F.lit(True)))
    whole = F.to_json(F.struct(*stored.columns), {"ignoreNullFields": "false"})
    values = F.array(F.struct(F.lit(None).cast("string").alias("column"), whole.alias("value")),
                     *(F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in stored.columns))
    found = sides.select(F.col(key).cast("long").alias("key_value"), "_new", F.inline(values)).groupBy("key_value", "column", "value").agg(
        F.bool_or("_new").alias("new"), F.bool_or(~F.col("_new")).alias("stored"))
    differs = F.col("new") != F.col("stored")
    keys = found.groupBy("key_value").agg(
        F.bool_or("new").alias("new"), F.bool_or("stored").alias("stored"), F.bool_or(F.col("column").isNull() & differs).alias("differs"),
        F.sort_array(F.collect_set(F.when(differs, F.col("column")))).alias("columns"))
    change = F.when(~F.col("stored"), "added").when(~F.col("new"), "removed").otherwise("changed")
    return keys.where("differs").select(
        F.lit(name).alias("table_name"), "key_value", change.alias("change"),
        F.when(change == "changed", F.col("columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def sheet_load_changes(t: Tables) -> DataFrame:
    """What loading the current workbooks would change in the stored users and order forms; nothing is written."""
    _, records = sheet_records(t.sheet_rows)
    return table_changes(t.sheets_users, sheet_table(records, "Users"), "id", "sheets_users").unionByName(
        table_changes(t.sheets_order_forms, sheet_table(records, "Order Form"), "order_form_id", "sheets_order_forms"))
