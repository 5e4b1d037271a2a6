"""Reference SQL (DuckDB dialect) for the exact task analytics in ``analytics``."""

from tallybook.plans.delivery import CURRENT_TASKS_SQL

_T = f"WITH t AS ({CURRENT_TASKS_SQL})\n"

OVERDUE_TASKS_SQL = _T + """
SELECT id AS task_id, account_id, due_at, done_at, (epoch_us(done_at) - epoch_us(due_at)) // 1000000 AS late_seconds
FROM t WHERE is_done = 1 AND done_at IS NOT NULL AND due_at IS NOT NULL AND done_at > due_at
"""

OPEN_TASK_BACKLOG_SQL = _T + """
SELECT account_id, CAST(date_trunc('month', created_at) AS DATE) AS created_month, COUNT(*) AS open_tasks,
       CAST(COALESCE(SUM(hours), 0) AS DECIMAL(18,2)) AS open_hours
FROM t WHERE is_done = 0 GROUP BY 1, 2
"""

RUN_DELIVERY_SUMMARY_SQL = _T + """
SELECT r.id AS run_id, r.start_date, r.end_date, COUNT(*) AS tasks, COUNT(*) FILTER (WHERE t.is_done = 1) AS done_tasks,
       CAST(COALESCE(SUM(t.hours) FILTER (WHERE t.is_done = 1), 0) AS DECIMAL(18,2)) AS done_hours,
       COUNT(DISTINCT t.account_id) AS accounts
FROM t JOIN runs r ON r.id = t.test_cycle_id GROUP BY r.id, r.start_date, r.end_date
"""

DEVICE_USAGE_SUMMARY_SQL = _T + """
, used AS (
    SELECT DISTINCT t.id, d.description, t.hours
    FROM t
    JOIN task_list_responses r ON r.id = t.foreign_key AND t.foreign_key_type = 'task_list_response'
    JOIN task_list_response_devices d ON d.task_list_response_id = r.id
    WHERE d.description IS NOT NULL
)
SELECT description, COUNT(*) AS tasks, CAST(SUM(hours) AS DECIMAL(18,2)) AS hours FROM used GROUP BY description
"""

TOP_DEVICE_DESCRIPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY responses DESC, description) AS INTEGER) AS rank, description, responses
FROM (
    SELECT description, COUNT(DISTINCT task_list_response_id) AS responses
    FROM task_list_response_devices WHERE description IS NOT NULL GROUP BY description
    ORDER BY responses DESC, description LIMIT 10
)
"""

HOURS_OUTLIER_TASKS_SQL = _T + """
, h AS (SELECT id, task_type_id, hours FROM t WHERE hours IS NOT NULL),
med AS (SELECT task_type_id, median(CAST(hours AS DOUBLE)) AS type_median FROM h GROUP BY task_type_id),
dev AS (SELECT h.*, m.type_median, abs(CAST(h.hours AS DOUBLE) - m.type_median) AS dev FROM h JOIN med m USING (task_type_id)),
mad AS (SELECT task_type_id, median(dev) AS type_mad FROM dev GROUP BY task_type_id)
SELECT dev.id AS task_id, dev.task_type_id, dev.hours, dev.type_median, mad.type_mad
FROM dev JOIN mad USING (task_type_id)
WHERE mad.type_mad > 0 AND dev.dev > 5 * mad.type_mad
"""

LATE_APPROVALS_SQL = _T + """
SELECT account_id, CAST(date_trunc('month', approved_at) AS DATE) AS approved_month, COUNT(*) AS late_tasks,
       CAST(COALESCE(SUM(hours), 0) AS DECIMAL(18,2)) AS late_hours,
       CAST(MAX(CAST(approved_at AS DATE) - CAST(done_at AS DATE)) AS INTEGER) AS max_lag_days
FROM t
WHERE is_done = 1 AND done_at IS NOT NULL AND approved_at IS NOT NULL
  AND CAST(approved_at AS DATE) - CAST(done_at AS DATE) >= 30
GROUP BY 1, 2
"""
