"""Named stages: intermediate results kept for later statements in the session."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.session import fresh_suffix


def stage_materialize(df: DataFrame, name: str, storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` and register it as temp view ``name``.

    The cache is filled by the first action and reused by every later plan over the view.
    Blocks lost with an executor are recomputed from lineage; memory pressure spills to disk.
    Materializing again computes the stage anew and releases the earlier one. The stage is read by
    name only: Spark answers any query from the cache whose plan holds a cached plan, whatever the
    files hold by then, so a condition that no other plan has keeps the stage to itself.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary:
        spark.table(name).unpersist()
    df = df.where(F.lit(fresh_suffix()) != "").persist(storage)
    df.createOrReplaceTempView(name)
    return df
