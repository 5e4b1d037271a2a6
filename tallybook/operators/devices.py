"""Device summaries of task-list responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_listagg(devices: DataFrame, sep: str = ", ") -> DataFrame:
    """Per response id: its distinct non-NULL descriptions in binary order, joined with ``sep``.

    An all-NULL response gives NULL, not ''. ``collect_set`` aggregates map-side, so a response's
    repeated rows are merged before the shuffle.
    """
    agg = devices.groupBy("task_list_response_id").agg(F.collect_set("description").alias("_set"))
    return agg.select(
        "task_list_response_id",
        F.when(F.size("_set") > 0, F.array_join(F.array_sort("_set"), sep)).alias("devices"),
    )
