"""Reference SQL (DuckDB dialect) for the invoices and explanations; tables are views under their names."""

from tallybook.plans.delivery import CURRENT_TASKS_SQL, DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, DELIVERED_WORK_ALL_ACCOUNTS_SQL
from tallybook.plans.orders import ORDER_STAGING_SQL, ORDERS_MONTHLY_WITH_FORM_SQL
from tallybook.plans.reports_sql import ACCOUNT_MONTH_STATEMENT_SQL

# Every task on every contract row, with the hours of that row's earlier tasks in one running sum.
INVOICE_LINE_ITEMS_SQL = f"""
WITH contracts AS (SELECT *, row_number() OVER () AS contract FROM ({ORDERS_MONTHLY_WITH_FORM_SQL}) om),
tasks AS (
    SELECT account_id, date_trunc('month', approved_at)::DATE AS month, task_type_category, task_id, approved_at, coalesce(sum(hours), 0) AS hours
    FROM ({DELIVERED_WORK_ALL_ACCOUNTS_SQL}) dw WHERE approved_at IS NOT NULL AND is_billable = 1 AND is_done = 1
    GROUP BY ALL
),
lines AS (
    SELECT tasks.*, order_form_id, hours_usage, coalesce(hours_included_monthly, 0) AS allowance, coalesce(rate, 0) AS rate, coalesce(overage_fee, 0) AS fee,
           sum(hours) OVER (PARTITION BY tasks.account_id, tasks.month, task_type_category, contract ORDER BY approved_at, task_id ROWS UNBOUNDED PRECEDING) AS used
    FROM tasks LEFT JOIN contracts
      ON contracts.account_id = tasks.account_id AND order_month = month AND lower(order_type) = lower(task_type_category)
)
SELECT account_id, month, order_form_id, task_type_category, task_id, hours::DECIMAL(18,2) AS hours,
       (greatest(0, least(hours, allowance - (used - hours))))::DECIMAL(18,2) AS included_hours, (hours - included_hours)::DECIMAL(18,2) AS overage_hours,
       (included_hours * rate)::DECIMAL(28,4) AS included_revenue,
       if(hours_usage = 'Monthly', overage_hours * fee, 0)::DECIMAL(28,4) AS overage_revenue
FROM lines
"""


def statement_known_before(closing: str) -> str:
    """The account statement from the task versions known before a closing."""
    return ACCOUNT_MONTH_STATEMENT_SQL.replace(
        "FROM project_tasks\n", f"FROM (SELECT * FROM project_tasks WHERE updated_at < TIMESTAMP '{closing} 00:00:00') project_tasks\n")


TERM_HOURS_BURNDOWN_SQL = f"""
WITH forms AS (SELECT DISTINCT * FROM sheets_order_forms WHERE hours_usage = 'Per term'),
terms AS (SELECT *, row_number() OVER () AS term FROM ({ORDER_STAGING_SQL.replace("FROM sheets_order_forms", "FROM forms")}) s WHERE hours_included IS NOT NULL),
months AS (
    SELECT DISTINCT terms.*, date_trunc('month', DATE '1899-12-30' + trim(field)::INTEGER)::DATE AS month
    FROM terms, unnest(string_split(lookup_months, ',')) AS fields(field) WHERE NOT regexp_full_match(field, '\\s*')
),
worked AS ({DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL.replace("AND (is_approved = 0 OR approved_at >= TIMESTAMP '2024-01-01 00:00:00')", "")})
SELECT account_id, order_form_id, order_type, month, hours_included, delivered_hours,
       (sum(delivered_hours) OVER (PARTITION BY term ORDER BY month))::DECIMAL(18,2) AS used_hours,
       (hours_included - used_hours)::DECIMAL(18,2) AS remaining_hours
FROM (
    SELECT months.*, coalesce((SELECT sum(delivered_hours) FROM worked WHERE worked.account_id = months.account_id AND delivered_month = month
                               AND lower(task_type_category) = lower(order_type)), 0)::DECIMAL(18,2) AS delivered_hours
    FROM months
) m
"""

# Each rule takes its tasks out of those that the rules before it left.
BILLING_EXCLUSION_REASONS_SQL = f"""
WITH tasks AS (
    SELECT t.*, (SELECT task_type_category_id FROM task_types WHERE task_types.id = task_type_id) AS category_id FROM ({CURRENT_TASKS_SQL}) t
),
reasons AS (
    SELECT id, account_id, hours, [x FOR x IN [
        if(account_id NOT IN (SELECT id FROM accounts), 'unknown_account', NULL),
        if(project_id IS NOT NULL AND project_id NOT IN (SELECT id FROM projects WHERE managed_by_user = 0), 'managed_project', NULL),
        if(category_id IS NULL, 'no_category', NULL), if(category_id IN (5, 9, 15), 'excluded_category', NULL),
        if(approved_at IS NULL, 'not_approved', NULL),
        if(approved_at < TIMESTAMP '2024-01-01 00:00:00' AND is_approved IS DISTINCT FROM 0, 'before_cutoff', NULL),
        if(is_billable IS DISTINCT FROM 1, 'not_billable', NULL), if(is_done IS DISTINCT FROM 1, 'not_done', NULL), 'billed'] IF x IS NOT NULL][1] AS reason
    FROM tasks
)
SELECT account_id, reason, count(*) AS tasks, coalesce(sum(hours), 0)::DECIMAL(18,2) AS hours FROM reasons GROUP BY account_id, reason
"""
