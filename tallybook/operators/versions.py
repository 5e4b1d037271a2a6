"""Current state of replicated rows: the latest version of each key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Per ``key``, the row with the greatest ``version``.

    Rows equal in key and version are exact copies, so the one kept among them does not matter.
    Planned as one shuffle on the key; Spark also applies the rank limit inside each input
    partition before the shuffle, so copies and superseded versions that sit together are
    dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_tasks(project_tasks: DataFrame) -> DataFrame:
    """Tasks as they are now: the latest replicated version of every task id."""
    return latest_versions(project_tasks, "id", "updated_at")


def latest_versions_where(df: DataFrame, predicate: Column, key: str = "id", version: str = "updated_at") -> DataFrame:
    """The latest version of each key, kept only when it satisfies ``predicate`` (a condition on
    the row itself), with less data moved than filtering after ``latest_versions``.

    Among the rows that satisfy the predicate (a filter Spark can push into the scan), the
    newest per key is taken with the ranked window, which also drops copies inside each input
    partition before the shuffle, so even a key with a huge group of copies moves one row per
    partition. It is kept only if it is the key's latest version overall, which a key-only
    aggregate of (key, max version) gives, combined map-side. A row that passes the predicate
    and is the latest version is exactly a latest version that passes it, so the result equals
    ``latest_versions(df).where(predicate)``; when the predicate is selective, whole rows move
    only for the keys that pass.
    """
    newest = df.groupBy(F.col(key).alias("_lv_key")).agg(F.max(version).alias("_lv_version"))
    candidates = latest_versions(df.where(predicate), key, version)
    # Equality on the key only, so the join reuses the window's partitioning; a version is never
    # above its key's maximum, so ">=" keeps exactly the latest.
    joined = candidates.join(newest, (F.col(key) == F.col("_lv_key")) & (F.col(version) >= F.col("_lv_version")))
    return joined.drop("_lv_key", "_lv_version")
