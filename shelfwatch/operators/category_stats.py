"""Exact per-group price statistics that stay distributed under skew.

Ranking or taking the median of each (category, day) with a window over the
raw rows would sort a whole group inside one task; one category can hold a
large share of all rows.  Instead the rows are first counted per distinct
price (partial aggregation before the shuffle), and positions within each
group come from running counts inside price buckets of the group plus the
counts of earlier buckets, so even a group with very many distinct prices
is spread over many tasks.  The statistics are joined back on (group, price).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.rounding import round_half_away


# Width of the price buckets a group is cut into (currency units).
BUCKET_WIDTH = 1.0


def price_histogram(df: DataFrame, group_cols: Sequence[str], price_col: str,
                    bucket_width: float = BUCKET_WIDTH) -> DataFrame:
    """Per (group, price): rows at that price, rows strictly below, group size, exact median.

    Columns: *group_cols, price_col, n_at_price, n_below, n_above, group_size,
    group_median.  The median is the middle value for an odd size and the
    mean of the two middle values for an even size; each row counts once.

    Each group's distinct prices are cut into buckets of ``bucket_width``
    currency units.  Running counts are taken inside each (group, bucket) and
    offset by the counts of the group's earlier buckets, so a window
    partition holds the distinct prices of one bucket (at most 100 prices
    in pence for a width of 1) or the occupied buckets of one group (bounded
    by its price range), never the rows of a group: a huge group spreads
    over many tasks.  The two middle prices are the ones whose position
    range covers the middle positions.  Joins to per-group and per-bucket
    rows have one row per key, so adaptive execution can split a hot key or
    broadcast.
    """
    g = list(group_cols)
    price = F.col(price_col)
    hist = (df.groupBy(*g, price_col).agg(F.count(F.lit(1)).alias("n_at_price"))
            .withColumn("_bucket", F.floor(price / F.lit(float(bucket_width)))))
    per_bucket = hist.groupBy(*g, "_bucket").agg(F.sum("n_at_price").alias("_in_bucket"))
    by_bucket = Window.partitionBy(*g).orderBy("_bucket")
    per_bucket = (per_bucket
                  .withColumn("_bucket_start", F.coalesce(F.sum("_in_bucket").over(
                      by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("group_size", F.sum("_in_bucket").over(
                      by_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    within = (Window.partitionBy(*g, "_bucket").orderBy(price_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hist = (hist.withColumn("_local", F.sum("n_at_price").over(within))
            .join(per_bucket.drop("_in_bucket"), g + ["_bucket"])
            .withColumn("n_through", F.col("_bucket_start") + F.col("_local"))
            .withColumn("n_below", F.col("n_through") - F.col("n_at_price"))
            .withColumn("n_above", F.col("group_size") - F.col("n_through"))
            .drop("_bucket", "_local", "_bucket_start"))
    # 0-based positions of the two middle rows (equal for an odd size).
    lo_pos = F.floor((F.col("group_size") - 1) / 2)
    hi_pos = F.floor(F.col("group_size") / 2)

    def covers(pos: Column) -> Column:
        return (F.col("n_below") <= pos) & (pos < F.col("n_through"))

    middles = (hist.filter(covers(lo_pos) | covers(hi_pos)).groupBy(*g)
               .agg(((F.max(F.when(covers(lo_pos), price))
                      + F.max(F.when(covers(hi_pos), price))) / 2).alias("group_median")))
    return hist.join(middles, g).drop("n_through")


def rank_columns(hist: DataFrame) -> DataFrame:
    """Add price rank (most expensive first, gaps after ties) and percentile."""
    pct = F.when(F.col("group_size") <= 1, F.lit(0.0)).otherwise(
        round_half_away(F.col("n_below") / (F.col("group_size") - 1), 4))
    return (hist.withColumn("price_rank", (F.col("n_above") + 1).cast("int"))
            .withColumn("price_percentile", pct))
