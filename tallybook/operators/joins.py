"""Join helpers that keep skewed or NULL-heavy keys from piling into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str | Column, right_key: str,
                       spread: str | Column = "id", matchable: Column | None = None) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key [AND matchable]``, for keys that are often NULL.

    A plain sort-merge join hashes every NULL key to the same partition, so a foreign key that is
    NULL for a third of the rows makes one straggler task. Here the equi-join key of a row that
    cannot match (NULL key, or ``matchable`` not true) is replaced by ``spread``, a
    well-distributed column such as the task id, and the join condition still requires the row
    to be matchable. Those rows therefore never match, exactly as in the plain join, but they
    hash evenly over the partitions. The key stays an equi-join key, so the planner remains free
    to broadcast a small right side.
    """
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    sp = F.col(spread) if isinstance(spread, str) else spread
    can_match = lk.isNotNull() if matchable is None else (lk.isNotNull() & matchable)
    join_key = F.when(can_match, lk.cast("bigint")).otherwise(sp.cast("bigint"))
    return left.join(right, (join_key == F.col(right_key).cast("bigint")) & can_match, "left")
