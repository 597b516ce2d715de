"""Daily price metrics over the fact content F (one row per sku and day).

Per-product metrics use row frames over a product's own days ordered by
date: "7 days" means the row and up to 6 earlier observed rows, so missing
days are skipped, and frames continue across title or category changes.
A product has at most one row per day, so these window partitions are
bounded by the number of days.  Per-(category, day) statistics come from
the price histogram in ``category_stats``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.rounding import ratio, round_half_away
from shelfwatch.operators.category_stats import price_histogram, rank_columns

PRICE = "current_price"
CATEGORY_DAY = ["category", "collection_date"]


def _by_sku():
    return Window.partitionBy("sku").orderBy("collection_date")


def _trailing(rows: int):
    return _by_sku().rowsBetween(-(rows - 1), Window.currentRow)


def _pct_change(price: Column, prior: Column) -> Column:
    return round_half_away(ratio(F.lit(100.0) * (price - prior), prior), 2)


def sku_window_columns(f: DataFrame) -> DataFrame:
    """Add every per-product window metric to F in one window pass."""
    p = F.col(PRICE)
    prior_day = F.lag(p, 1).over(_by_sku())
    prior_week = F.lag(p, 7).over(_by_sku())
    return (f
            .withColumn("avg_price_7d", F.avg(p).over(_trailing(7)))
            .withColumn("avg_price_30d", F.avg(p).over(_trailing(30)))
            .withColumn("days_in_30d_window", F.count(p).over(_trailing(30)))
            .withColumn("_sd_30d", F.stddev_samp(p).over(_trailing(30)))
            .withColumn("prior_day_price", prior_day)
            .withColumn("prior_week_price", prior_week)
            .withColumn("day_over_day_change", p - F.col("prior_day_price"))
            .withColumn("day_over_day_change_pct", _pct_change(p, F.col("prior_day_price")))
            .withColumn("week_over_week_change", p - F.col("prior_week_price"))
            .withColumn("week_over_week_change_pct", _pct_change(p, F.col("prior_week_price")))
            .withColumn("price_volatility_30d", round_half_away(F.col("_sd_30d"), 4))
            .drop("_sd_30d"))


def category_price_stats(f: DataFrame) -> DataFrame:
    """Per (category, day, price): rank, percentile, group size and median."""
    hist = rank_columns(price_histogram(f, CATEGORY_DAY, PRICE))
    return hist.select(
        *CATEGORY_DAY, PRICE,
        F.col("price_rank").alias("category_price_rank"),
        F.col("price_percentile").alias("category_price_percentile"),
        F.col("group_size").alias("category_sku_count"),
        F.col("group_median").alias("category_median_price"),
    )


def with_category_stats(f: DataFrame) -> DataFrame:
    """Join each F row to its (category, day, price) statistics.

    The statistics table has one row per distinct price of a group;
    adaptive execution broadcasts it when its measured size allows and
    otherwise splits skewed partitions of the F side.  Both sides derive
    from the same reduction, whose shuffle the plan reuses.
    """
    return f.join(category_price_stats(f), on=CATEGORY_DAY + [PRICE], how="inner")


def discount_columns(df: DataFrame) -> DataFrame:
    return (df
            .withColumn("discount_depth", round_half_away(
                ratio(F.col("list_price") - F.col(PRICE), F.col("list_price")), 4))
            .withColumn("premium_to_category_median", round_half_away(
                ratio(F.col(PRICE) - F.col("category_median_price"),
                      F.col("category_median_price")), 4)))


def price_moving_avg(f: DataFrame) -> DataFrame:
    return sku_window_columns(f).select(
        "sku", "collection_date", PRICE, "avg_price_7d", "avg_price_30d", "days_in_30d_window")


def price_change(f: DataFrame) -> DataFrame:
    return sku_window_columns(f).select(
        "sku", "collection_date", PRICE,
        "prior_day_price", "day_over_day_change", "day_over_day_change_pct",
        "prior_week_price", "week_over_week_change", "week_over_week_change_pct")


def price_volatility(f: DataFrame) -> DataFrame:
    return sku_window_columns(f).select(
        "sku", "collection_date", F.col("days_in_30d_window").alias("n_days"),
        "price_volatility_30d")


def category_rank(f: DataFrame) -> DataFrame:
    return with_category_stats(f).select(
        "sku", "collection_date", F.col("category").alias("category_name"), PRICE,
        "category_price_rank", "category_price_percentile", "category_sku_count")


def category_median(f: DataFrame) -> DataFrame:
    hist = price_histogram(f, CATEGORY_DAY, PRICE)
    return (hist.groupBy(*CATEGORY_DAY)
            .agg(F.max("group_size").alias("sku_count"),
                 F.max("group_median").alias("category_median_price"))
            .select(F.col("category").alias("category_name"), "collection_date",
                    "sku_count", "category_median_price"))


def discount_depth(f: DataFrame) -> DataFrame:
    return discount_columns(with_category_stats(f)).select(
        "sku", "collection_date", F.col("category").alias("category_name"),
        "list_price", PRICE, "discount_depth", "category_median_price",
        "premium_to_category_median")


SKU_DAILY_METRICS_COLUMNS = [
    "sku", "collection_date", "title", "category_name", "list_price", "current_price",
    "available_count", "avg_price_7d", "avg_price_30d", "day_over_day_change",
    "day_over_day_change_pct", "week_over_week_change", "week_over_week_change_pct",
    "category_price_rank", "category_price_percentile", "category_sku_count",
    "discount_depth", "category_median_price", "premium_to_category_median",
    "price_volatility_30d",
]


def with_daily_metrics(f: DataFrame) -> DataFrame:
    """Every metric above beside F's own columns, from one scan of F.

    The category statistics come from the price histogram, so F is never
    self-joined.  The product windows come last: their many figures are not
    shuffled, and the result lies in partitions by sku.
    """
    return discount_columns(sku_window_columns(with_category_stats(f))).withColumnRenamed("category", "category_name")


def sku_daily_metrics(f: DataFrame) -> DataFrame:
    """One wide row per product and day."""
    return with_daily_metrics(f).select(*SKU_DAILY_METRICS_COLUMNS)


def latest_date(f: DataFrame):
    """The newest collection date of F, or None when F is empty (one scalar)."""
    return f.agg(F.max("collection_date")).first()[0]


def shortlist_filter(df: DataFrame, threshold: float) -> DataFrame:
    return df.filter(F.col("premium_to_category_median") > F.lit(threshold))


SHORTLIST_COLUMNS = [
    "sku", "collection_date", "title", "category_name", "current_price",
    "category_median_price", "premium_to_category_median", "category_price_rank",
    "category_sku_count",
]


def repricing_shortlist_for(f_day: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Products of the given day's rows whose rounded premium is strictly above threshold."""
    wide = discount_columns(with_category_stats(f_day)).withColumnRenamed("category", "category_name")
    return (shortlist_filter(wide, threshold)
            .select(*SHORTLIST_COLUMNS)
            .orderBy(F.desc("premium_to_category_median"), F.asc("sku")))


def overpriced_spells(depth: DataFrame, newest, threshold: float = 0.15) -> DataFrame:
    """Runs of successive rows in which a product's rounded premium is strictly above ``threshold``.

    ``depth`` holds the columns of ``discount_depth`` and ``newest`` the latest
    collection date of all products.  Missing days do not end a spell.  The rows
    of a spell have the same number of other rows of their product before them,
    which names it; ``ended_on`` is the date of the row that ended it.
    """
    over = F.coalesce(F.col("premium_to_category_median") > F.lit(threshold), F.lit(False))
    rows = depth.select(
        "sku", "collection_date", "premium_to_category_median", over.alias("over"),
        F.sum(F.when(over, 0).otherwise(1)).over(_by_sku()).alias("spell"), F.lead("collection_date").over(_by_sku()).alias("next_date"))
    return rows.where("over").groupBy("sku", "spell").agg(
        F.min("collection_date").alias("first_date"), F.max("collection_date").alias("last_date"),
        F.count(F.lit(1)).alias("observations"), F.max("premium_to_category_median").alias("peak_premium"),
        F.max_by("next_date", "collection_date").alias("ended_on")).drop("spell").withColumn(
        "is_current", F.col("last_date") == F.lit(newest).cast("date"))


def overpricing_sales_effect(f: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Units sold a day of overpriced products and of the others, by category, estimated from falling stock.

    ``f`` has ``available_count`` and ``availability_text`` beside category and
    prices.  Each product's successive known stocks make a pair, which belongs to
    the earlier day's category and premium.  A rise counts as no sale, so
    restocking hides sales and the figures are low estimates.
    """
    stock = F.coalesce("available_count", F.when(F.col("availability_text") == "Out of stock", 0))
    over = F.coalesce(F.col("premium_to_category_median") > F.lit(threshold), F.lit(False))
    known = discount_columns(with_category_stats(f)).select("sku", "collection_date", "category", over.alias("overpriced"), stock.alias("stock"))
    pairs = known.where("stock is not null").withColumns({
        "sold": F.greatest(F.col("stock") - F.lead("stock").over(_by_sku()), F.lit(0)),
        "next_date": F.lead("collection_date").over(_by_sku())}).where("stock > 0 and next_date is not null")
    return pairs.groupBy(F.col("category").alias("category_name"), "overpriced").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.date_diff("next_date", "collection_date")).alias("days"),
        F.sum("sold").alias("units_sold")).withColumn("units_per_day", F.col("units_sold") / F.col("days"))


def like_for_like_index(f: DataFrame, lowest: float, highest: float) -> DataFrame:
    """Chain each category's price level from its products' own price moves, 100 on its first day.

    A day's relative is the geometric mean of price over prior price, both of
    the same product in the same category, so products that join or leave do not
    count.  Prices outside ``lowest`` to ``highest`` are left out.  The means are
    combined before the shuffle; only one row per category and day is ordered.
    """
    listed = Window.partitionBy("sku", "category").orderBy("collection_date")
    usable = f.where(F.col(PRICE).between(lowest, highest))
    move = F.ln(PRICE) - F.ln(F.lag(PRICE).over(listed))
    daily = usable.select(*CATEGORY_DAY, move.alias("move")).groupBy(*CATEGORY_DAY).agg(
        F.count("move").alias("matched_skus"), F.coalesce(F.avg("move"), F.lit(0.0)).alias("move"))
    chain = Window.partitionBy("category").orderBy("collection_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(F.col("category").alias("category_name"), "collection_date", "matched_skus",
                        F.exp("move").alias("price_relative"), (F.lit(100.0) * F.exp(F.sum("move").over(chain))).alias("price_index"))


def title_price_history(f: DataFrame, title: str | None) -> DataFrame:
    """The wide metrics' price history of one title, newest first, without computing them for all products.

    Product windows run over the title's SKUs, and category statistics over the
    categories and days on which they were listed.
    """
    skus = f.where(F.col("title") == F.lit(title)).select("sku").distinct()
    own = sku_window_columns(f.join(skus, "sku", "left_semi")).where(F.col("title") == F.lit(title))
    rivals = f.select(*CATEGORY_DAY, PRICE).join(own.select(*CATEGORY_DAY).distinct(), CATEGORY_DAY, "left_semi")
    return (discount_columns(own.join(category_price_stats(rivals), [*CATEGORY_DAY, PRICE]))
            .select("sku", "collection_date", "title", PRICE, "avg_price_7d", "avg_price_30d", "discount_depth", "category_price_rank")
            .orderBy(F.desc("collection_date"), F.asc("sku")))


def category_overview(f: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per category and day: size, rounded mean/min/max/spread and a price index.

    The index is 100 x the day's unrounded mean over the unrounded mean of
    the category's own first day.  The per-day aggregate is combined
    map-side, so it is small; the base-day window runs over that aggregate.
    """
    p = F.col(PRICE)
    daily = f.groupBy(*CATEGORY_DAY).agg(
        F.count(F.lit(1)).alias("sku_count"), F.avg(p).alias("_mean"),
        F.min(p).alias("_min"), F.max(p).alias("_max"))
    first_day = Window.partitionBy("category").orderBy("collection_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    base = F.first("_mean").over(first_day)
    out = daily.select(
        F.col("category").alias("category_name"), "collection_date", "sku_count",
        round_half_away(F.col("_mean"), 2).alias("avg_price"),
        round_half_away(F.col("_min"), 2).alias("min_price"),
        round_half_away(F.col("_max"), 2).alias("max_price"),
        round_half_away(F.col("_max") - F.col("_min"), 2).alias("price_spread"),
        round_half_away(ratio(F.lit(100.0) * F.col("_mean"), base), 2).alias("price_index"),
    )
    keyed = out.join(dim_category.select("category_key", "category_name"), "category_name", "left")
    return keyed.select("category_key", "category_name", "collection_date", "sku_count",
                        "avg_price", "min_price", "max_price", "price_spread", "price_index")
