"""The six data-quality checks of a load, computed set-based.

Checks report; they never filter.  Each produces one row
(name, passed, observed, detail).  All six derive from one per-date summary
of the stored fact, so a report for one run date reads that date's
partition (plus row counts of earlier dates), and a backfill over every
date is the same plan without the date filter instead of one query per
date and check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PRICE_MIN = 0.01
PRICE_MAX = 500.00
DRIFT_THRESHOLD = 0.30
DRIFT_WINDOW = 14

# Check names in report order.
CHECK_NAMES = [
    "no_nulls_in_required_columns",
    "price_within_plausible_range",
    "freshness",
    "row_count_drift",
    "no_duplicate_natural_keys",
    "referential_integrity",
]


def _flag(cond: Column) -> Column:
    return F.when(cond, 1).otherwise(0)


def per_date_summary(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                     price_min: float = PRICE_MIN, price_max: float = PRICE_MAX) -> DataFrame:
    """Per collection date: rows, rows lacking a required value, rows with a price out
    of range, rows with a dangling key, and SKUs keyed more than once."""
    required_missing = (F.col("sku").isNull() | F.col("product_key").isNull()
                        | F.col("category_key").isNull() | F.col("list_price").isNull()
                        | F.col("current_price").isNull())

    def out_of_range(c: str) -> Column:
        return (F.col(c) < F.lit(price_min)) | (F.col(c) > F.lit(price_max))

    bad_price = F.coalesce(out_of_range("list_price"), F.lit(False)) | \
        F.coalesce(out_of_range("current_price"), F.lit(False))
    products = dim_product.select("product_key").distinct().withColumn("_has_product", F.lit(True))
    categories = dim_category.select("category_key").distinct().withColumn("_has_category", F.lit(True))
    keyed = fact.join(products, "product_key", "left").join(categories, "category_key", "left")
    dangling = F.col("_has_product").isNull() | F.col("_has_category").isNull()
    rows = keyed.groupBy("collection_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(_flag(required_missing)).alias("null_rows"),
        F.sum(_flag(bad_price)).alias("bad_price_rows"),
        F.sum(_flag(dangling)).alias("dangling_rows"),
    )
    dups = (fact.groupBy("collection_date", "sku").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("collection_date").agg(F.sum(_flag(F.col("_n") > 1)).alias("dup_keys")))
    return rows.join(dups, "collection_date", "left")


def drift_history(counts: DataFrame, window: int = DRIFT_WINDOW) -> DataFrame:
    """Per date: the upper median row count of up to ``window`` earlier dates with rows.

    ``counts`` has one row per date (collection_date, n_rows); the window runs
    over that small table, not over the fact.
    """
    prior = Window.orderBy("collection_date").rowsBetween(-window, -1)
    hist = F.sort_array(F.collect_list("n_rows").over(prior))
    return counts.select(
        "collection_date", "n_rows",
        F.when(F.size(hist) > 0, F.element_at(hist, (F.floor(F.size(hist) / 2) + 1).cast("int")))
        .alias("trailing_median"))


def _check_rows(df: DataFrame, latest: Column, threshold: float) -> DataFrame:
    """Turn one summary row per date into six check rows per date."""
    d = F.col("collection_date")
    null_rows = F.coalesce(F.col("null_rows"), F.lit(0))
    bad_rows = F.coalesce(F.col("bad_price_rows"), F.lit(0))
    dup_keys = F.coalesce(F.col("dup_keys"), F.lit(0))
    dangling = F.coalesce(F.col("dangling_rows"), F.lit(0))
    today = F.coalesce(F.col("n_rows"), F.lit(0))
    median = F.col("trailing_median")
    drift = F.abs(today - median) / median
    fresh_obs = F.datediff(d, latest).cast("double")

    def check(order: int, name: str, passed: Column, observed: Column, detail: Column) -> Column:
        return F.struct(F.lit(order).alias("check_order"), F.lit(name).alias("name"),
                        passed.alias("passed"), observed.cast("double").alias("observed"),
                        detail.alias("detail"))

    checks = F.array(
        check(1, CHECK_NAMES[0], null_rows == 0, null_rows,
              F.format_string("%d rows with a null required column", null_rows)),
        check(2, CHECK_NAMES[1], bad_rows == 0, bad_rows,
              F.format_string("%d rows outside £0.01-£500.00", bad_rows)),
        check(3, CHECK_NAMES[2], F.coalesce(latest == d, F.lit(False)), fresh_obs,
              F.format_string("max collection_date is %s, expected %s",
                              F.coalesce(F.date_format(latest, "yyyy-MM-dd"), F.lit("None")),
                              F.date_format(d, "yyyy-MM-dd"))),
        check(4, CHECK_NAMES[3], median.isNull() | (drift <= F.lit(threshold)),
              F.when(median.isNotNull(), drift),
              F.when(median.isNull(), F.lit("no prior runs to compare against")).otherwise(
                  F.format_string("today=%d, trailing median=%d, drift=%.1f%%",
                                  today, median, drift * 100))),
        check(5, CHECK_NAMES[4], dup_keys == 0, dup_keys,
              F.format_string("%d duplicated (sku, collection_date) keys", dup_keys)),
        check(6, CHECK_NAMES[5], dangling == 0, dangling,
              F.format_string("%d fact rows with a dangling dimension key", dangling)),
    )
    return df.select("collection_date", F.explode(checks).alias("c")).select("collection_date", "c.*")


def quality_report(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                   run_date: dt.date, threshold: float = DRIFT_THRESHOLD,
                   window: int = DRIFT_WINDOW) -> DataFrame:
    """The six checks for one run date, in fixed order; a failure stops nothing.

    Only the run date's partition is read in full.  Earlier dates contribute
    their row counts to the drift baseline and the newest date decides
    freshness; both reach the Spark driver as two scalars.
    """
    spark = fact.sparkSession
    d = F.lit(run_date)
    day = per_date_summary(fact.filter(F.col("collection_date") == d), dim_product, dim_category)
    counts = (fact.filter(F.col("collection_date") < d).groupBy("collection_date")
              .agg(F.count(F.lit(1)).alias("n_rows"))
              .orderBy(F.desc("collection_date")).limit(window).collect())
    prior = sorted(r["n_rows"] for r in counts)
    median = prior[len(prior) // 2] if prior else None
    latest = fact.agg(F.max("collection_date")).first()[0]
    summary = (spark.range(1).select(d.alias("collection_date"))
               .join(day, "collection_date", "left")
               .withColumn("trailing_median", F.lit(median).cast("long")))
    return _check_rows(summary, F.lit(latest).cast("date"), threshold).drop("collection_date")


def quality_history(fact: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
                    threshold: float = DRIFT_THRESHOLD, window: int = DRIFT_WINDOW) -> DataFrame:
    """The six checks for every loaded date, each as if run on that date."""
    summary = per_date_summary(fact, dim_product, dim_category)
    drift = drift_history(summary.select("collection_date", "n_rows"), window)
    latest = fact.agg(F.max("collection_date")).first()[0]
    joined = summary.join(drift.drop("n_rows"), "collection_date")
    return _check_rows(joined, F.lit(latest).cast("date"), threshold).select(
        "collection_date", "name", "passed", "observed")
