"""Reference SQL (DuckDB dialect) for the input audits in ``audits``."""

from tallybook.plans.delivery import CURRENT_TASKS_SQL

_FORM_COLUMNS = (
    "account_id, order_form_id, start_date, end_date, lookup_months, type, hours_usage, type_x_hours_included, "
    "type_x_hourly_rate, type_x_overage_fee, type_1_hours_included, type_1_rate, type_1_overage_fee, "
    "type_3_hours_included, type_5_hours_included, type_2_hours_included, type_2_rate, type_2_overage_fee, "
    "type_4_hours_included, type_4_rate, type_3_overage_fee"
)

ORDER_FORM_VALIDATION_SQL = f"""
WITH f AS (
    SELECT order_form_id, lookup_months, hours_usage,
           COUNT(*) OVER (PARTITION BY {_FORM_COLUMNS}) AS copies,
           list_transform(string_split(lookup_months, ','), lambda x: trim(x)) AS flds
    FROM sheets_order_forms
),
g AS (
    SELECT *,
           list_filter(list_transform(flds, lambda x, i: CASE WHEN x <> '' THEN i END), lambda i: i IS NOT NULL) AS nb,
           list_transform(list_filter(flds, lambda x: x <> ''),
                          lambda x: date_trunc('month', DATE '1899-12-30' + CAST(x AS INTEGER))) AS months
    FROM f
),
p AS (
    SELECT order_form_id, 'no_months' AS problem FROM g WHERE lookup_months IS NULL OR len(nb) = 0
    UNION ALL
    SELECT order_form_id, 'blank_field' FROM g WHERE len(nb) > 0 AND list_max(nb) - list_min(nb) + 1 > len(nb)
    UNION ALL
    SELECT order_form_id, 'unknown_usage' FROM g WHERE hours_usage IS NULL OR hours_usage NOT IN ('Monthly', 'Per term')
    UNION ALL
    SELECT order_form_id, 'over_50_months' FROM g WHERE len(flds) > 50
    UNION ALL
    SELECT order_form_id, 'repeated_month' FROM g WHERE len(list_distinct(months)) < len(months)
    UNION ALL
    SELECT order_form_id, 'copied_row' FROM g WHERE copies > 1
)
SELECT order_form_id, problem, COUNT(*) AS rows_affected FROM p GROUP BY order_form_id, problem
"""

_KEY_AUDIT = """
SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({col} AS BIGINT) AS key_value, COUNT(*) AS occurrences,
       COUNT(DISTINCT ({cols})) > 1 AS conflicting
FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1
"""

KEY_UNIQUENESS_AUDIT_SQL = "\nUNION ALL\n".join(
    _KEY_AUDIT.format(table=table, col=col, cols=cols) for table, col, cols in [
        ("accounts", "id", "id, name, status, created_at"),
        ("projects", "id", "id, account_id, name, managed_by_user"),
        ("task_types", "id", "id, task_type_category_id, name"),
        ("task_type_categories", "id", "id, title"),
        ("runs", "id", "id, name, start_date, end_date"),
        ("task_list_responses", "id", "id, task_list_id, submitted_at"),
        ("sheets_users", "id", "id, user_country, user_type, user_type_id, job_title"),
        ("primary_tms", "account_id", "account_id, team_name"),
        ("sheets_order_forms", "order_form_id", _FORM_COLUMNS),
    ]
)

_ORPHAN = """
SELECT t.id AS task_id, '{col}' AS column_name, t.{col} AS missing_value FROM t
WHERE t.{col} IS NOT NULL {extra} AND NOT EXISTS (SELECT 1 FROM {table} x WHERE x.id = t.{col})
"""

ORPHAN_TASK_REFERENCES_SQL = f"WITH t AS ({CURRENT_TASKS_SQL})\n" + "\nUNION ALL\n".join(
    _ORPHAN.format(col=col, table=table, extra=extra) for col, table, extra in [
        ("project_id", "projects", ""), ("task_type_id", "task_types", ""),
        ("assigned_to_user_id", "sheets_users", ""), ("approved_by", "sheets_users", ""),
        ("created_by", "sheets_users", ""), ("test_cycle_id", "runs", ""),
        ("foreign_key", "task_list_responses", "AND t.foreign_key_type = 'task_list_response'"),
    ]
)
