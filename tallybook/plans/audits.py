"""Data-quality audits of the inputs the report trusts: order forms, lookup keys, task references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import BLANK, serial_to_date
from tallybook.functions.tasks import truncate_to_month
from tallybook.operators.joins import left_join_nullable
from tallybook.operators.versions import current_tasks
from tallybook.sources.tables import Tables

MAX_LISTED_MONTHS = 50


def form_problems(forms: DataFrame, max_months: int = MAX_LISTED_MONTHS) -> DataFrame:
    """Each distinct form row with its copy count and the list of problems it shows.

    Identical rows are grouped first, so copies are counted, not re-checked."""
    grouped = forms.groupBy(*forms.columns).agg(F.count(F.lit(1)).alias("_copies"))
    fields = F.transform(F.split("lookup_months", ","), lambda x: F.trim(x))
    nonblank_idx = F.filter(F.transform("_fields", lambda x, i: F.when(~x.rlike(BLANK), i)), lambda i: i.isNotNull())
    months = F.transform(F.filter("_fields", lambda x: ~x.rlike(BLANK)),
                         lambda x: truncate_to_month(serial_to_date(x)))
    g = grouped.withColumn("_fields", fields).withColumn("_nb", nonblank_idx).withColumn("_months", months)
    checks = [
        ("no_months", F.col("lookup_months").isNull() | (F.size("_nb") == 0)),
        ("blank_field", (F.size("_nb") > 0)
         & ((F.array_max("_nb") - F.array_min("_nb") + 1) > F.size("_nb"))),
        ("unknown_usage", ~F.coalesce(F.col("hours_usage").isin("Monthly", "Per term"), F.lit(False))),
        (f"over_{max_months}_months", F.coalesce(F.size("_fields"), F.lit(0)) > max_months),
        ("repeated_month", F.size(F.array_distinct("_months")) < F.size("_months")),
        ("copied_row", F.col("_copies") > 1),
    ]
    problems = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
                        lambda p: p.isNotNull())
    return g.select("order_form_id", "_copies", problems.alias("problems"))


def order_form_validation(t: Tables) -> DataFrame:
    """One row per order form id and problem, with the number of form rows showing it."""
    p = form_problems(t.sheets_order_forms)
    return (p.select("order_form_id", "_copies", F.explode("problems").alias("problem"))
            .groupBy("order_form_id", "problem").agg(F.sum("_copies").cast("bigint").alias("rows_affected")))


# Lookup keys the billing joins assume unique: (table, key column).
AUDITED_KEYS = [
    ("accounts", "id"), ("projects", "id"), ("task_types", "id"), ("task_type_categories", "id"), ("runs", "id"),
    ("task_list_responses", "id"), ("sheets_users", "id"), ("primary_tms", "account_id"),
    ("sheets_order_forms", "order_form_id"),
]


def key_uniqueness_audit(t: Tables) -> DataFrame:
    """Key values occurring in more than one row, and whether those rows conflict.

    Repeated keys are found from the keys alone; only their rows are then read in full and compared."""
    parts = []
    for table, col in AUDITED_KEYS:
        df = t[table]
        repeated = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_key")).count().where("count > 1")
        parts.append(
            df.join(repeated, F.col(col) == F.col("_key"))
            .groupBy(F.col("_key").cast("bigint").alias("key_value"), F.col("count").alias("occurrences"))
            .agg(F.count_distinct(F.struct(*df.columns)).alias("_versions"))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "key_value", "occurrences",
                    (F.col("_versions") > 1).alias("conflicting")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Task references checked for dangling values: (column, referenced table).
TASK_REFERENCES = [
    ("project_id", "projects"), ("task_type_id", "task_types"), ("assigned_to_user_id", "sheets_users"),
    ("approved_by", "sheets_users"), ("created_by", "sheets_users"), ("test_cycle_id", "runs"),
    ("foreign_key", "task_list_responses"),
]


def orphan_task_references(t: Tables) -> DataFrame:
    """Task references that point at nothing.

    Every task stays one row while its references are looked up in turn, so small targets are broadcast without moving
    the tasks, and only missing references become rows."""
    tasks = current_tasks(t.project_tasks).select(
        F.col("id").alias("task_id"),
        *[(F.when(F.col("foreign_key_type") == "task_list_response", F.col(c)) if c == "foreign_key" else F.col(c))
          .cast("bigint").alias(c) for c, _ in TASK_REFERENCES])
    for c, table in TASK_REFERENCES:
        ids = t[table].where(F.col("id").isNotNull()).select(F.col("id").cast("bigint").alias(f"_found_{c}")).distinct()
        tasks = left_join_nullable(tasks, ids, c, f"_found_{c}", "task_id")
    missing = F.array(*[F.when(F.col(c).isNotNull() & F.col(f"_found_{c}").isNull(),
                               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_value"))) for c, _ in TASK_REFERENCES])
    return tasks.select("task_id", F.inline(F.array_compact(missing)))
