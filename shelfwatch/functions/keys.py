"""Surrogate keys and running totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, value_col: str, order_cols: Sequence[str],
                  out_col: str) -> DataFrame:
    """Add the inclusive running sum of ``value_col`` over the global order of ``order_cols``.

    Distributed, with no single-partition window and no group gathered in
    one task: rows are range-partitioned on ``order_cols`` (balanced by
    sampling, so a huge group spans many partitions), summed inside each
    partition, and shifted by the totals of the partitions before them (one
    row per partition, so broadcasting them is bounded by the partition
    count).  The tagged rows are checkpointed so every later use sees the
    same partitioning.  Rows with equal ``order_cols`` get distinct, ordered
    running values.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    pid = F.spark_partition_id()
    tagged = (ordered
              .withColumn("_pid", pid)
              .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
              .checkpoint(eager=True))
    inside = Window.partitionBy("_pid").orderBy("_row").rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value_col).over(inside))
    totals = tagged.groupBy("_pid").agg(F.sum(value_col).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_row", "_local", "_offset"))


def with_sequential_keys(df: DataFrame, key_col: str, start_after: int,
                         order_cols: Sequence[str]) -> DataFrame:
    """Number the rows of ``df`` start_after+1, start_after+2, ... in ``order_cols`` order.

    A running count (see :func:`running_total`), so no single-partition
    window is needed and every use of the result sees the same keys.
    """
    counted = running_total(df.withColumn("_one", F.lit(1)), "_one", order_cols, "_seq")
    return (counted.withColumn(key_col, F.lit(int(start_after)) + F.col("_seq"))
            .drop("_one", "_seq"))

