"""Surrogate keys: consecutive integers assigned without gathering rows.

A global `row_number()` runs in one task. Here every row is stored with its
partition and its position there, so a retried task finds the same keys. The
rows of each partition are counted (one number per partition, bounded by the
partition count, not by the data) and turned into offsets, and each row's key
is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignstar.sources.storage import store


def number_rows(df: DataFrame, key_col: str, start: int = 0) -> DataFrame:
    """Add `key_col` = start+1 .. start+N in the frame's partition order."""
    place = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(place.cast("long"), 33)
    fixed = store(df.withColumns({"_pid": place, "_pos": position}), "numbered-rows")
    offsets, running = [], start
    for row in fixed.groupBy("_pid").agg(F.count("*").alias("_n")).orderBy("_pid").collect():
        offsets.append((row["_pid"], running))
        running += row["_n"]
    offsets_df = df.sparkSession.createDataFrame(offsets, "_pid int, _offset long")
    return (fixed.join(F.broadcast(offsets_df), "_pid")
            .withColumn(key_col, F.col("_offset") + F.col("_pos") + F.lit(1))
            .drop("_pid", "_pos", "_offset"))


def ordered_keys(df: DataFrame, key_col: str, order_by, start: int = 0) -> DataFrame:
    """Add `key_col` = start+1 .. start+N in `order_by` order.

    The frame is range-partitioned and sorted within partitions (a distributed
    sort) before numbering, so partition order is key order.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return number_rows(ordered, key_col, start)
