"""A current-state table keyed by id, kept as numbered batches of row versions.

Each batch is written to a folder of its own and touches nothing else; the current state is the latest version of
every key over all batches. A batch that was interrupted or is applied again overwrites only its own folder, so a stop
never loses stored rows, and a small batch costs no more than it holds. When many batches have gathered, ``compact``
starts a new table from the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallybook.operators.versions import latest_versions

BATCH = "_batch"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one batch, replacing what an earlier attempt at the same batch left."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches with their batch number (none before the first batch)."""
    stored = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        return spark.read.schema(stored).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], stored)


class KeyedTable:
    """Current state keyed by ``key``: a row is replaced only by a strictly later ``version``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str = "id",
                 version: str = "updated_at"):
        self.spark, self.path, self.schema, self.key, self.version = spark, path, schema, key, version

    def versions(self) -> DataFrame:
        """All stored versions with their batch number."""
        return read_batches(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        """The current rows, declared columns only."""
        return latest_versions(self.versions().drop(BATCH), self.key, self.version)

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Add one batch of versions; returns its newest row of every key, as stored."""
        rows = batch.select(*self.schema.fieldNames())
        write_batch(latest_versions(rows, self.key, self.version), self.path, batch_id)
        return self.versions().where(F.col(BATCH) == batch_id).drop(BATCH)

    def compact(self, path: str) -> KeyedTable:
        """The same state as a new table at ``path`` with one row a key, ready for batches numbered from 0 on.

        Use it from then on in place of this one, whose folder can then be removed.
        """
        table = KeyedTable(self.spark, path, self.schema, self.key, self.version)
        table.merge(self.read(), -1)
        return table
