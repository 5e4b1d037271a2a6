"""The monthly contract schedule expanded from the wide order forms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.billing import monthly_allowance
from tallybook.functions.months import BLANK, list_count, list_fields, serial_to_date
from tallybook.functions.tasks import truncate_to_month
from tallybook.operators.contracts import explode_month_list, unpivot_order_types, work_type_structs

ORDERS_MONTHLY_COLUMNS = [
    "account_id", "order_month", "month_count", "order_type", "hours_usage", "hours_included_monthly", "rate",
    "overage_fee",
]


def orders_monthly(forms: DataFrame, max_months: int | None = None, with_form_id: bool = False) -> DataFrame:
    """One row per form row, work type and non-blank month token, with the monthly allowance.

    Months are expanded first (one ``posexplode`` per form) and the six work types second (one
    ``inline``), so the month arithmetic runs once per token, not once per token and type.
    Everything is narrow: no shuffle. ``max_months`` bills only the first listed positions.
    """
    keep = ["account_id", "order_form_id", "hours_usage"] + [c for c in forms.columns if c.startswith("type_")]
    months = explode_month_list(forms.select("lookup_months", *keep), keep=keep, max_months=max_months)
    out = months.select("account_id", "order_form_id", "order_month", "month_count", "hours_usage",
                        F.inline(work_type_structs()))
    cols = [
        "account_id", "order_month", "month_count", "order_type", "hours_usage",
        monthly_allowance(F.col("hours_usage"), F.col("hours_included"), F.col("month_count"))
        .alias("hours_included_monthly"),
        "rate", "overage_fee",
    ]
    if with_form_id:
        cols.insert(1, "order_form_id")
    return out.select(*cols)


def orders_monthly_once(forms: DataFrame) -> DataFrame:
    """The contract schedule without repeats: copied form rows count once, and so does a month that a form lists twice.

    The form's own columns are kept. ``month_count``, and with it the monthly share of a term's hours, is that of the
    whole list, as in ``orders_monthly``.
    """
    serials = F.filter(list_fields(F.col("lookup_months")), lambda x: ~x.rlike(BLANK))
    months = F.array_distinct(F.transform(serials, lambda x: truncate_to_month(serial_to_date(x))))
    rows = unpivot_order_types(forms.distinct(), keep=forms.columns).withColumns({
        "order_month": F.explode(months), "month_count": list_count(F.col("lookup_months"))})
    return rows.withColumn("hours_included_monthly", monthly_allowance(F.col("hours_usage"), F.col("hours_included"), F.col("month_count")))


# Reference SQL (DuckDB dialect): each form's work types as a list of structs, each month list split into its fields.

ORDER_STAGING_SQL = """
SELECT account_id, order_form_id, start_date, end_date, lookup_months, hours_usage, unnest([
    {'order_type': 'Type X', 'hours_included': type_x_hours_included, 'rate': type_x_hourly_rate, 'overage_fee': type_x_overage_fee},
    {'order_type': 'Type 1', 'hours_included': type_1_hours_included, 'rate': type_1_rate, 'overage_fee': type_1_overage_fee},
    {'order_type': 'Type 2', 'hours_included': type_2_hours_included, 'rate': type_2_rate, 'overage_fee': type_2_overage_fee},
    {'order_type': 'Type 3', 'hours_included': type_3_hours_included, 'rate': NULL, 'overage_fee': type_3_overage_fee},
    {'order_type': 'Type 4', 'hours_included': type_4_hours_included, 'rate': type_4_rate, 'overage_fee': NULL},
    {'order_type': 'Type 5', 'hours_included': type_5_hours_included, 'rate': NULL, 'overage_fee': NULL}
], recursive := true)
FROM sheets_order_forms
"""

# Months a list stands for; commas around the list do not count.
MONTH_COUNT_SQL = """CAST(if(regexp_full_match(coalesce(lookup_months, ''), '\\s*'), 0,
    len(string_split(trim(lookup_months, ','), ','))) AS INTEGER)"""

# A month's share of a term's hours, in whole cents so that halves go away from zero exactly.
MONTH_SHARE_SQL = """CAST(sign({hours}) * ((200 * abs({hours}) + month_count)::BIGINT // (2 * nullif(month_count, 0))) / 100
    AS DECIMAL(10,2))"""

ORDERS_MONTHLY_WITH_FORM_SQL = """
SELECT account_id, order_form_id, date_trunc('month', DATE '1899-12-30' + trim(field)::INTEGER)::DATE AS order_month,
       month_count, order_type, hours_usage,
       CASE hours_usage WHEN 'Monthly' THEN hours_included WHEN 'Per term' THEN {share} END AS hours_included_monthly,
       rate, overage_fee, position
FROM (
    SELECT *, {month_count} AS month_count, unnest(string_split(lookup_months, ',')) AS field,
           generate_subscripts(string_split(lookup_months, ','), 1)::INTEGER AS position
    FROM ({staging}) typed
) listed
WHERE NOT regexp_full_match(field, '\\s*')
""".format(staging=ORDER_STAGING_SQL, month_count=MONTH_COUNT_SQL, share=MONTH_SHARE_SQL.format(hours="hours_included"))

ORDERS_MONTHLY_SQL = f"""
SELECT account_id, order_month, month_count, order_type, hours_usage, hours_included_monthly, rate, overage_fee
FROM ({ORDERS_MONTHLY_WITH_FORM_SQL}) om
"""
