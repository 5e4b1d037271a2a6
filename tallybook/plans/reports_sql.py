"""Reference SQL (DuckDB dialect) for the billing reports in ``reports``, over all accounts."""

from tallybook.plans.billing import BILLING_REPORT_ALL_ACCOUNTS_SQL
from tallybook.plans.delivery import DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL, DELIVERED_WORK_ALL_ACCOUNTS_SQL
from tallybook.plans.orders import ORDERS_MONTHLY_SQL, ORDERS_MONTHLY_WITH_FORM_SQL

_R = f"WITH r AS ({BILLING_REPORT_ALL_ACCOUNTS_SQL})\n"

ACCOUNT_MONTH_STATEMENT_SQL = _R + """
SELECT account_id, month,
       CAST(SUM(hours_delivered) AS DECIMAL(18,2)) AS hours_delivered,
       CAST(SUM(included_hours_billed) AS DECIMAL(18,2)) AS included_hours_billed,
       CAST(SUM(overage_hours_billed) AS DECIMAL(18,2)) AS overage_hours_billed,
       CAST(SUM(included_revenue) AS DECIMAL(28,4)) AS included_revenue,
       CAST(SUM(overage_revenue) AS DECIMAL(28,4)) AS overage_revenue,
       CAST(SUM(included_revenue) + SUM(overage_revenue) AS DECIMAL(28,4)) AS total_revenue
FROM r GROUP BY account_id, month
"""

TOP_ACCOUNTS_BY_REVENUE_SQL = _R + """
, totals AS (
    SELECT month, account_id, CAST(SUM(included_revenue + overage_revenue) AS DECIMAL(28,4)) AS total_revenue
    FROM r GROUP BY month, account_id
)
SELECT month, CAST(rank AS INTEGER) AS rank, account_id, total_revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_revenue DESC, account_id) AS rank FROM totals
) WHERE rank <= 10
"""

UNBILLED_WORK_SQL = f"""
WITH d AS ({DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL}), o AS ({ORDERS_MONTHLY_SQL})
SELECT account_id, delivered_month, task_type_category, delivered_hours, tasks_delivered FROM d
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.account_id = d.account_id AND o.order_month = d.delivered_month
                  AND lower(o.order_type) = lower(d.task_type_category))
"""

UNUSED_ALLOWANCE_SQL = f"""
WITH d AS ({DELIVERED_MONTHLY_ALL_ACCOUNTS_SQL}), o AS ({ORDERS_MONTHLY_SQL})
SELECT account_id, order_month, order_type, hours_usage, hours_included_monthly FROM o
WHERE hours_included_monthly > 0
  AND NOT EXISTS (SELECT 1 FROM d WHERE o.account_id = d.account_id AND o.order_month = d.delivered_month
                  AND lower(o.order_type) = lower(d.task_type_category))
"""

DOUBLE_BILLED_MONTHS_SQL = f"""
SELECT account_id, order_month, lower(order_type) AS type_key, COUNT(*) AS contract_rows,
       COUNT(DISTINCT order_form_id) AS distinct_forms
FROM ({ORDERS_MONTHLY_WITH_FORM_SQL}) om
GROUP BY account_id, order_month, lower(order_type)
HAVING COUNT(*) > 1
"""

CONTRACT_UTILIZATION_SQL = _R + """
SELECT account_id, lower(task_type) AS type_key,
       CAST(SUM(hours_included_monthly) AS DECIMAL(18,2)) AS allowance,
       CAST(SUM(hours_delivered) AS DECIMAL(18,2)) AS delivered,
       CAST(SUM(included_hours_billed) AS DECIMAL(18,2)) AS used,
       CASE WHEN SUM(hours_included_monthly) <> 0
            THEN CAST(SUM(included_hours_billed) AS DOUBLE) / CAST(SUM(hours_included_monthly) AS DOUBLE) END
           AS utilization
FROM r GROUP BY account_id, lower(task_type)
"""

CONTRACTED_MONTH_ISLANDS_SQL = f"""
WITH m AS (
    SELECT DISTINCT account_id, lower(order_type) AS type_key, order_month
    FROM ({ORDERS_MONTHLY_SQL}) om WHERE hours_included_monthly IS NOT NULL
),
g AS (
    SELECT *, year(order_month) * 12 + month(order_month)
              - row_number() OVER (PARTITION BY account_id, type_key ORDER BY order_month) AS grp
    FROM m
)
SELECT account_id, type_key, MIN(order_month) AS start_month, MAX(order_month) AS end_month,
       CAST(COUNT(*) AS INTEGER) AS months
FROM g GROUP BY account_id, type_key, grp
"""

_BILLABLE = f"""
WITH w AS (
    SELECT *, CAST(date_trunc('month', approved_at) AS DATE) AS approved_month
    FROM ({DELIVERED_WORK_ALL_ACCOUNTS_SQL}) dw
    WHERE approved_at IS NOT NULL AND is_billable = 1 AND is_done = 1
)
"""

DELIVERED_HOURS_BY_TEAM_SQL = _BILLABLE + """
SELECT team_name, approved_month, COUNT(DISTINCT task_id) AS tasks, CAST(SUM(hours) AS DECIMAL(18,2)) AS hours
FROM w GROUP BY team_name, approved_month
"""

DELIVERED_HOURS_BY_ASSIGNEE_COUNTRY_SQL = _BILLABLE + """
SELECT lower(regexp_replace(assignee_country, '^\\s+|\\s+$', '', 'g')) AS country_key, approved_month,
       COUNT(DISTINCT task_id) AS tasks, CAST(SUM(hours) AS DECIMAL(18,2)) AS hours
FROM w GROUP BY 1, 2
"""
