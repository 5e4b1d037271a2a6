"""Reference SQL (DuckDB dialect) for accrued revenue; tables are views under their names."""

from tallybook.plans.billing import BILLING_REPORT_ALL_ACCOUNTS_SQL
from tallybook.plans.delivery import DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, DELIVERED_WORK_ALL_ACCOUNTS_SQL

_CUTOFF = "AND (is_approved = 0 OR approved_at >= TIMESTAMP '2024-01-01 00:00:00')"
_WORK = f"""
SELECT account_id, task_id, task_type_category, hours, approved_at IS NULL AS waiting,
       date_trunc('month', coalesce(approved_at, done_at_utc))::DATE AS delivered_month
FROM ({DELIVERED_WORK_ALL_ACCOUNTS_SQL.replace(_CUTOFF, "")}) dw
WHERE is_done = 1 AND is_billable = 1 AND (approved_at IS NOT NULL OR (is_approved = 0 AND done_at_utc IS NOT NULL))
"""


def _revenue_of(condition: str) -> str:
    """The billing report over part of the work, summed by lower-cased work type."""
    monthly = f"""SELECT account_id, delivered_month, task_type_category, count(DISTINCT task_id) AS tasks_delivered, sum(hours) AS delivered_hours
        FROM ({_WORK}) work WHERE {condition} GROUP BY ALL"""
    return f"""SELECT account_id, month, lower(task_type) AS task_type, sum(included_revenue) AS included, sum(overage_revenue) AS overage
        FROM ({BILLING_REPORT_ALL_ACCOUNTS_SQL.replace(DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, monthly)}) report GROUP BY ALL"""


# Two billing reports, over approved work and over all of it, and their difference where work waits.
ACCRUED_REVENUE_SQL = f"""
WITH waiting AS (
    SELECT account_id, delivered_month AS month, lower(task_type_category) AS task_type, count(DISTINCT task_id) AS waiting_tasks,
           coalesce(sum(hours), 0)::DECIMAL(18,2) AS waiting_hours
    FROM ({_WORK}) work WHERE waiting GROUP BY ALL
),
approved AS ({_revenue_of("NOT waiting")}), everything AS ({_revenue_of("true")})
SELECT waiting.*, (coalesce(everything.included, 0) - coalesce(approved.included, 0))::DECIMAL(28,4) AS included_revenue,
       (coalesce(everything.overage, 0) - coalesce(approved.overage, 0))::DECIMAL(28,4) AS overage_revenue
FROM waiting
LEFT JOIN everything ON everything.account_id = waiting.account_id AND everything.month = waiting.month
    AND everything.task_type IS NOT DISTINCT FROM waiting.task_type
LEFT JOIN approved ON approved.account_id = waiting.account_id AND approved.month = waiting.month
    AND approved.task_type IS NOT DISTINCT FROM waiting.task_type
"""
