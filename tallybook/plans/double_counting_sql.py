"""Reference SQL (DuckDB dialect) for what is counted twice; tables are views under their names."""

from tallybook.plans.delivery import CURRENT_TASKS_SQL, DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, DELIVERED_WORK_ALL_ACCOUNTS_SQL
from tallybook.plans.orders import ORDERS_MONTHLY_SQL, ORDERS_MONTHLY_WITH_FORM_SQL
from tallybook.plans.reports_sql import ACCOUNT_MONTH_STATEMENT_SQL

_FORMS_ONCE = """FROM (SELECT * REPLACE (row_number() OVER () AS order_form_id) FROM (SELECT DISTINCT * FROM sheets_order_forms)) forms"""
_MONTHS_ONCE = f"""SELECT * EXCLUDE (order_form_id) FROM (
    SELECT DISTINCT * EXCLUDE (position) FROM ({ORDERS_MONTHLY_WITH_FORM_SQL.replace("FROM sheets_order_forms", _FORMS_ONCE)}) listed_months
) months_once"""
_WORK_ONCE = DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL.replace(
    DELIVERED_WORK_ALL_ACCOUNTS_SQL, f"SELECT DISTINCT ON (task_id) * FROM ({DELIVERED_WORK_ALL_ACCOUNTS_SQL}) repeated")

# The account statement, and the same statement over work, forms and months without repeats.
BILLING_OVERSTATEMENT_SQL = f"""
SELECT account_id, month, billed.hours_delivered AS hours_billed, corrected.hours_delivered AS hours_corrected,
       billed.total_revenue AS revenue_billed, corrected.total_revenue AS revenue_corrected,
       (revenue_billed - revenue_corrected)::DECIMAL(28,4) AS overstated_revenue
FROM ({ACCOUNT_MONTH_STATEMENT_SQL}) billed
JOIN ({ACCOUNT_MONTH_STATEMENT_SQL.replace(ORDERS_MONTHLY_SQL, _MONTHS_ONCE).replace(DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, _WORK_ONCE)}) corrected
USING (account_id, month)
WHERE hours_billed <> hours_corrected OR revenue_billed <> revenue_corrected
"""

# One pass over each tester's reports in the order of their starts.
OVERLAPPING_TIME_REPORTS_SQL = f"""
WITH reports AS (
    SELECT id, assigned_to_user_id AS user_id, account_id, hours, starts_at, starts_at + to_seconds((hours * 3600)::BIGINT) AS ends_at
    FROM ({CURRENT_TASKS_SQL}) t
    WHERE foreign_key_type = 'time_reporting' AND assigned_to_user_id IS NOT NULL AND starts_at IS NOT NULL AND hours > 0
),
marked AS (
    SELECT *, coalesce(starts_at >= max(ends_at) OVER (PARTITION BY user_id ORDER BY starts_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
    FROM reports
),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY user_id ORDER BY starts_at, id ROWS UNBOUNDED PRECEDING) AS block FROM marked)
SELECT user_id, min(starts_at) AS block_start, max(ends_at) AS block_end, count(*) AS reports, count(DISTINCT account_id) AS accounts,
       sum(hours)::DECIMAL(18,2) AS booked_hours,
       ((sum(hours) * 3600000000)::BIGINT - (epoch_us(max(ends_at)) - epoch_us(min(starts_at)))) // 1000000 AS excess_seconds
FROM numbered GROUP BY user_id, block HAVING count(*) > 1
"""
