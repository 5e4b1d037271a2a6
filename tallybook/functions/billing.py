"""Column expressions for the billing rules: allowances, billed hours and revenue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schemas import HOURS, REVENUE, SUM_HOURS


def decimal_divide_round(total: Column, count: Column) -> Column:
    """``total / count`` in exact decimal arithmetic, rounded to cents with halves away from zero.

    NULL when count is 0 or NULL. Remainders are lost: 100 / 3 gives 33.33.
    """
    return F.round(F.try_divide(total, count), 2).cast(HOURS)


def monthly_allowance(hours_usage: Column, hours_included: Column, month_count: Column) -> Column:
    """Monthly hour allowance: the whole allowance for 'Monthly', an even share of it for 'Per term'.

    Usage modes match exactly, so any other spelling gives NULL.
    """
    return (
        F.when(hours_usage == "Monthly", hours_included.cast(HOURS))
        .when(hours_usage == "Per term", decimal_divide_round(hours_included, month_count))
        .cast(HOURS)
    )


def included_hours(delivered: Column, allowance: Column) -> Column:
    """Hours covered by the allowance: the lesser of delivered and allowed."""
    return F.least(delivered, allowance).cast(SUM_HOURS)


def overage_hours(delivered: Column, allowance: Column) -> Column:
    """Hours beyond the allowance, never negative."""
    return F.greatest(delivered - allowance, F.lit(0)).cast(SUM_HOURS)


def included_revenue(included: Column, rate: Column) -> Column:
    """Revenue of the hours the allowance covers, at the contract rate; not rounded."""
    return (included * rate).cast(REVENUE)


def overage_revenue(overage: Column, overage_fee: Column, hours_usage: Column) -> Column:
    """Overage is charged only on 'Monthly' contracts; per-term overage earns nothing."""
    return (
        F.when((hours_usage == "Monthly") & overage_fee.isNotNull() & (overage > 0), overage * overage_fee)
        .otherwise(F.lit(0))
        .cast(REVENUE)
    )
