"""Declared schemas of every table the billing jobs read or write, and the work-type map.

Ids and keys are bigint, 0/1 flags int, times timestamps without zone, money and hours decimal(10,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

HOURS = T.DecimalType(10, 2)
SUM_HOURS = T.DecimalType(18, 2)
REVENUE = T.DecimalType(28, 4)

_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "DECIMAL(10,2)": HOURS, "ARRAY<STRING>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """``"name TYPE; name TYPE"`` to a StructType with every field nullable."""
    fields = []
    for part in spec.split(";"):
        name, dtype = part.split()
        fields.append(T.StructField(name, _TYPES[dtype], True))
    return T.StructType(fields)


# Declared columns of the tables, in stored order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "project_tasks": _struct(
        "id BIGINT; account_id BIGINT; project_id BIGINT; task_type_id BIGINT; assigned_to_user_id BIGINT; "
        "approved_by BIGINT; created_by BIGINT; test_cycle_id BIGINT; foreign_key BIGINT; foreign_key_type STRING; "
        "title STRING; created_at TIMESTAMP_NTZ; starts_at TIMESTAMP_NTZ; done_at TIMESTAMP_NTZ; due_at TIMESTAMP_NTZ; "
        "approved_at TIMESTAMP_NTZ; is_done INT; is_approved INT; is_billable INT; hours DECIMAL(10,2); "
        "updated_at TIMESTAMP_NTZ"
    ),
    "accounts": _struct("id BIGINT; name STRING; status STRING; created_at TIMESTAMP_NTZ"),
    "projects": _struct("id BIGINT; account_id BIGINT; name STRING; managed_by_user INT"),
    "task_types": _struct("id BIGINT; task_type_category_id BIGINT; name STRING"),
    "task_type_categories": _struct("id BIGINT; title STRING"),
    "runs": _struct("id BIGINT; name STRING; start_date DATE; end_date DATE"),
    "task_list_responses": _struct("id BIGINT; task_list_id BIGINT; submitted_at TIMESTAMP_NTZ"),
    "task_list_response_devices": _struct("task_list_response_id BIGINT; description STRING"),
    "primary_tms": _struct("account_id BIGINT; team_name STRING"),
    "sheets_users": _struct("id BIGINT; user_country STRING; user_type STRING; user_type_id INT; job_title STRING"),
    "sheets_order_forms": _struct(
        "account_id BIGINT; order_form_id BIGINT; start_date DATE; end_date DATE; lookup_months STRING; "
        "type STRING; hours_usage STRING; type_x_hours_included DECIMAL(10,2); type_x_hourly_rate DECIMAL(10,2); "
        "type_x_overage_fee DECIMAL(10,2); type_1_hours_included DECIMAL(10,2); type_1_rate DECIMAL(10,2); "
        "type_1_overage_fee DECIMAL(10,2); type_3_hours_included DECIMAL(10,2); type_5_hours_included DECIMAL(10,2); "
        "type_2_hours_included DECIMAL(10,2); type_2_rate DECIMAL(10,2); type_2_overage_fee DECIMAL(10,2); "
        "type_4_hours_included DECIMAL(10,2); type_4_rate DECIMAL(10,2); type_3_overage_fee DECIMAL(10,2)"
    ),
    "sheet_rows": _struct("workbook STRING; tab STRING; row_idx INT; cells ARRAY<STRING>"),
}

BILLING_TABLES = [
    "project_tasks", "accounts", "projects", "task_types", "task_type_categories", "runs",
    "task_list_responses", "task_list_response_devices", "primary_tms", "sheets_users", "sheets_order_forms",
]

USERS_SCHEMA = TABLE_SCHEMAS["sheets_users"]
ORDER_FORM_SCHEMA = TABLE_SCHEMAS["sheets_order_forms"]
TASK_SCHEMA = TABLE_SCHEMAS["project_tasks"]


def table_ddl(schema: T.StructType) -> str:
    """Column list for CREATE TABLE."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)

# Work types of an order form: (order_type label, included-hours column, rate column, overage-fee column).
# None marks a measure the form does not carry for that type.
WORK_TYPES = [
    ("Type X", "type_x_hours_included", "type_x_hourly_rate", "type_x_overage_fee"),
    ("Type 1", "type_1_hours_included", "type_1_rate", "type_1_overage_fee"),
    ("Type 2", "type_2_hours_included", "type_2_rate", "type_2_overage_fee"),
    ("Type 3", "type_3_hours_included", None, "type_3_overage_fee"),
    ("Type 4", "type_4_hours_included", "type_4_rate", None),
    ("Type 5", "type_5_hours_included", None, None),
]

# Spreadsheet tabs to ingest: tab name, header anchor cell, target table, declared schema.
SHEET_SPECS = [
    ("Users", "ID", "sheets_users", USERS_SCHEMA),
    ("Order Form", "Account ID", "sheets_order_forms", ORDER_FORM_SCHEMA),
]

# Default billing parameters: the billed account, the approval cutoff and the
# task categories never billed (5 Internal, 9 Other, 15 Reimbursement).
DEFAULT_ACCOUNTS = (1078,)
DEFAULT_CUTOFF = "2024-01-01 00:00:00"
EXCLUDED_CATEGORIES = (5, 9, 15)
