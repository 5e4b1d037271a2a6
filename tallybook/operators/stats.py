"""Exact and approximate order statistics per group, without gathering a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str | Column, out: str = "median",
                 count_col: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count), as double.

    Rows are first reduced to a histogram of (group, value, count) with a map-side combine, and
    only the histogram is ranked: a group's work grows with its distinct values, not its rows,
    so a group holding a third of the data does not become one huge sort.
    """
    v = F.col(value) if isinstance(value, str) else value
    hist = (df.where(v.isNotNull()).groupBy(*keys, v.alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = hist.withColumns({"_hi": F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)),
                               "_total": F.sum("_n").over(Window.partitionBy(*keys))})
    ranked = ranked.withColumn("_lo", F.col("_hi") - F.col("_n") + 1)
    # 1-based middle ranks: (total + 1) div 2 and total div 2 + 1 (equal for odd totals).
    r1 = F.floor((F.col("_total") + 1) / 2)
    r2 = F.floor(F.col("_total") / 2) + 1
    hit1 = F.when((F.col("_lo") <= r1) & (r1 <= F.col("_hi")), F.col("_v").cast("double"))
    hit2 = F.when((F.col("_lo") <= r2) & (r2 <= F.col("_hi")), F.col("_v").cast("double"))
    aggs = [((F.max(hit1) + F.max(hit2)) / 2).alias(out)]
    if count_col:
        aggs.append(F.max("_total").alias(count_col))
    return ranked.groupBy(*keys).agg(*aggs)


def hash_uniform(seed: int, *cols: str | Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) per row, from a hash of ``cols`` and ``seed``.

    Unlike ``rand``, it does not depend on partitioning, so reruns and retried tasks agree."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
