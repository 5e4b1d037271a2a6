"""Order-form operators: work-type unpivot and month-list expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.functions.months import BLANK, list_count, list_fields, serial_to_date
from tallybook.functions.tasks import truncate_to_month
from tallybook.schemas import HOURS, WORK_TYPES

FORM_KEYS = ["account_id", "order_form_id", "start_date", "end_date", "lookup_months", "hours_usage"]


def _measure(col: str | None):
    return F.col(col).cast(HOURS) if col else F.lit(None).cast(HOURS)


def work_type_structs():
    """One struct per work type: (order_type, hours_included, rate, overage_fee), typed NULL where absent."""
    return F.array(*[
        F.struct(F.lit(label).alias("order_type"), _measure(h).alias("hours_included"),
                 _measure(r).alias("rate"), _measure(f).alias("overage_fee"))
        for label, h, r, f in WORK_TYPES
    ])


def unpivot_order_types(forms: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Six rows per form row, one per work type, kept even when all three measures are NULL.

    A single scan with ``inline``: narrow, no union of six reads.
    """
    keep = FORM_KEYS if keep is None else keep
    return forms.select(*keep, F.inline(work_type_structs()))


def explode_month_list(forms: DataFrame, keep: list[str] | None = None, max_months: int | None = None) -> DataFrame:
    """One row per non-blank field of ``lookup_months``, with its 1-based position among all fields.

    Blank fields keep their position but give no row; repeated serials give repeated rows; NULL
    or blank lists give none. ``month_count`` is computed on the whole list. With ``max_months``,
    only fields at positions 1..max_months produce rows.
    """
    keep = list(forms.columns) if keep is None else keep
    out = forms.select(
        *keep,
        list_count(F.col("lookup_months")).alias("month_count"),
        F.posexplode(list_fields(F.col("lookup_months"))).alias("_pos0", "_field"),
    )
    out = out.withColumn("token", F.trim("_field")).where(~F.col("token").rlike(BLANK))
    if max_months is not None:
        out = out.where(F.col("_pos0") < F.lit(max_months))
    return out.withColumns({
        "position": (F.col("_pos0") + 1).cast("int"),
        "order_month": truncate_to_month(serial_to_date(F.col("token"))),
    }).drop("_pos0", "_field")
