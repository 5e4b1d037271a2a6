"""Reading the operational and sheet tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.schemas import BILLING_TABLES, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Where a table's Parquet dataset lives in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table as Parquet, read with its declared schema (no inference, missing columns NULL)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the tables of one data folder, by name."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._overrides = dict(overrides or {})
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._read:
            self._read[name] = read_table(self.spark, self.data_dir, name)
        return self._read[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """The same folder with some tables replaced by given DataFrames."""
        return Tables(self.spark, self.data_dir, {**self._overrides, **frames})


def table_row_counts(tables: Tables, names: list[str] | None = None) -> DataFrame:
    """One row per table with its name and row count, copies included.

    The counts run as one job: each table is reduced to a single partial count and the
    per-table results are unioned, so nothing but one number per table leaves the executors.
    """
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in (names or BILLING_TABLES)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect): the row count of every billing table.
TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM {name}" for name in BILLING_TABLES
)
