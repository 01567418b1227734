"""Positions in a total order, computed without moving all rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1, 2, 3 ... in the given total order.

    A window without a partition would pull every row into one task.  Instead the
    rows are range-partitioned and sorted, each row gets its index within its
    partition, and the partition sizes (one row per partition, so a bounded table)
    give each partition its starting position.  The sorted rows are checkpointed to
    the shared folder so both uses see the same partitions.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    starts = sizes.withColumn(
        "_start", F.coalesce(F.sum("_rows").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # One row per partition of the sort: its size is bounded by the partition count.
    positioned = ordered.join(F.broadcast(starts.select("_part", "_start", "_first_id")), "_part")
    return (positioned
            .withColumn(name, F.col("_start") + (F.col("_row_id") - F.col("_first_id")) + 1)
            .drop("_part", "_row_id", "_start", "_first_id")
            .orderBy(name))


def with_previous(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add the ``value`` of the previous row of the same ``key`` in ``order``, or null.

    A window partitioned by key would put all rows of a heavy key in one task.
    Instead the rows are range-partitioned and sorted by (key, order), so a heavy
    key spans several balanced partitions.  Within a partition the previous row is
    a window over that partition only; across a boundary it is the last row of the
    preceding partition, taken from a table with one row per partition.
    """
    ordered = (df.orderBy(key, *order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row_id", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    within = Window.partitionBy("_part").orderBy("_row_id")
    tagged = (ordered.withColumn("_rn", F.row_number().over(within))
              .withColumn("_prev_key", F.lag(key).over(within))
              .withColumn("_prev_value", F.lag(value).over(within)))
    # The last row of every non-empty partition: one row per partition, a bounded table.
    last = (ordered.groupBy("_part")
            .agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")), F.col("_row_id")).alias("last")))
    boundary = last.select("_part", F.lag("last").over(Window.orderBy("_part")).alias("before"))
    joined = tagged.join(F.broadcast(boundary), "_part", "left")
    previous = (F.when(F.col("_rn") == 1, F.when(F.col("before.k").eqNullSafe(F.col(key)), F.col("before.v")))
                .otherwise(F.when(F.col("_prev_key").eqNullSafe(F.col(key)), F.col("_prev_value"))))
    return (joined.withColumn(name, previous)
            .drop("_part", "_row_id", "_rn", "_prev_key", "_prev_value", "before"))
