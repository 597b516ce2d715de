"""Cut a table into contiguous shards of nearly equal size by a global prefix sum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.sides import stored


def balanced_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Deal rows, in the order of ``order``, to ``shards`` contiguous shards of nearly equal size.

    Rows are spread over sorted ranges, sizes added up inside each range, and
    the ranges' totals added up across them, which gives every row its place in
    the whole table's bytes without sorting it in one task.  A row goes to the
    shard in which its middle lies when the total is cut at equal targets, so a
    shard misses its target by at most half a row at either end.

    Returns ``row`` (a struct of all input columns), ``size``, ``shard`` (from
    0) and ``slot``, the row's place in its shard, from 0 without gaps.  Pass
    only the columns that are needed: all of them are sorted and written once.

    Nulls come first in the order; rows that are equal in it are ordered by a
    hash of all their columns, so every run deals them alike.  A null size
    counts as 0.  A row larger than a target leaves the shards it covers empty
    but for itself.  If all sizes are 0, all rows go to shard 0.  An empty
    table gives no rows.
    """
    keys = [F.col("row")[name] for name in order] + [F.xxhash64("row")]
    whole = rows.select(F.struct(*rows.columns).alias("row"), F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"))
    # The id holds the range's number above its 33 lowest bits and the row's number below.
    ranged = whole.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    ranged = stored(ranged, "shard-ranges").withColumn("range", F.shiftright("id", 33))

    # One row per range, so these totals fit one task and a broadcast.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))

    up_to = Window.partitionBy("range").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(up_to) - F.col("size") / 2
    share = F.coalesce(F.try_divide(middle, F.col("all_bytes")), F.lit(0.0))
    dealt = ranged.join(F.broadcast(totals), "range").select(
        "row", "size", F.least(F.floor(share * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("id") - F.shiftleft("range", 33)).alias("number"))
    firsts = dealt.groupBy("shard").agg(F.min("number").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select("row", "size", "shard", (F.col("number") - F.col("first")).alias("slot"))
