"""Contract and usage billing on Spark.

Finds tables inside exported spreadsheets and loads them typed, builds a task-level fact of
delivered work from replicated operational tables, expands order forms into monthly allowances,
and reconciles the two into included hours, overage hours and revenue per account, month and
type of work.
"""
