"""Dashboard queries over the metrics and the run log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions.names import folded
from shelfwatch.functions.rounding import round_half_away
from shelfwatch.operators.metrics import SHORTLIST_COLUMNS
from shelfwatch.session import ship_package

SHORTLIST_THRESHOLD = 0.15


def run_log_status(run_log: DataFrame) -> DataFrame:
    """Always one row: the highest run_id's date, status and finish time, plus run counts.

    Unfinished and failed runs count in the reliability denominator.  One
    global aggregate; an empty log gives NULLs and zero counts.
    """
    latest = F.max_by(F.struct("run_date", "status", "finished_at"), F.col("run_id"))
    agg = run_log.agg(latest.alias("_l"), F.count(F.lit(1)).alias("total_runs"),
                      F.count_if(F.col("status") == "success").alias("successful_runs"))
    return agg.select(
        F.col("_l.run_date").alias("latest_run_date"),
        F.col("_l.status").alias("latest_run_status"),
        F.col("_l.finished_at").alias("latest_run_finished_at"),
        "total_runs", "successful_runs",
        round_half_away(F.try_divide(F.lit(100.0) * F.col("successful_runs"),
                                     F.nullif(F.col("total_runs"), F.lit(0))), 2)
        .alias("reliability_pct"))


def run_failure_breakdown(run_log: DataFrame) -> DataFrame:
    """Per failed check name: runs that failed it (each run once) and the latest such date."""
    names = F.from_json("failed_check_names", T.ArrayType(T.StringType()))
    per_run = run_log.select("run_id", "run_date",
                             F.explode(F.array_distinct(names)).alias("name"))
    return (per_run.filter(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("failed_runs"), F.max("run_date").alias("last_failed_date")))


def category_latest_snapshot(overview: DataFrame, latest: dt.date | None) -> DataFrame:
    """Category overview rows of the latest collection date."""
    return (overview.filter(F.col("collection_date") == F.lit(latest))
            .select("category_name", "collection_date", "sku_count", "avg_price",
                    "price_spread", "price_index"))


def sku_latest_kpis(wide: DataFrame) -> DataFrame:
    """Each product's own latest day from the wide metrics (combined map-side per sku)."""
    cols = ["collection_date", "title", "current_price", "price_volatility_30d",
            "category_price_rank", "category_price_percentile", "day_over_day_change_pct"]
    latest = wide.groupBy("sku").agg(F.max_by(F.struct(*cols), F.col("collection_date")).alias("_k"))
    return latest.select("sku", *[F.col(f"_k.{c}").alias(c) for c in cols])


def shortlist_top_n(shortlist: DataFrame, n: int = 20, category: str | None = None) -> DataFrame:
    """The first ``n`` shortlisted products by premium, with the (filtered) shortlist size.

    The limit is the feature: a top-n report.  The size is one scalar.
    """
    if category is not None:
        shortlist = shortlist.filter(F.col("category_name") == F.lit(category))
    size = shortlist.count()
    return (shortlist.orderBy(F.desc("premium_to_category_median"), F.asc("sku")).limit(n)
            .select("sku", "title", "category_name", "current_price", "category_median_price",
                    "premium_to_category_median", F.lit(size).cast("long").alias("shortlist_size")))


def shortlist_history(wide: DataFrame, threshold: float = SHORTLIST_THRESHOLD) -> DataFrame:
    """The shortlist of every collection date."""
    return wide.filter(F.col("premium_to_category_median") > F.lit(threshold)).select(*SHORTLIST_COLUMNS)


def shortlist_summary(spark, latest: dt.date | None, shortlisted: int, on_date: int) -> DataFrame:
    """One row: latest date, shortlist size, products observed that day and the share in percent."""
    row = [(latest, int(shortlisted), int(on_date))]
    df = spark.createDataFrame(row, "collection_date date, shortlisted bigint, skus_on_date bigint")
    return df.withColumn("shortlist_pct", round_half_away(
        F.try_divide(F.lit(100.0) * F.col("shortlisted"), F.nullif(F.col("skus_on_date"), F.lit(0))), 1))


def approx_category_median(f: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily median price per category from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group that is merged
    across partitions, so a huge category costs no more memory than a
    small one; its rank error is at most n / accuracy.
    """
    return (f.groupBy("category", "collection_date")
            .agg(F.count(F.lit(1)).alias("sku_count"),
                 F.percentile_approx("current_price", 0.5, accuracy).alias("approx_median_price"))
            .withColumnRenamed("category", "category_name"))


def assortment_changes(f: DataFrame) -> DataFrame:
    """Per category and collection date: products listed, newly listed and dropped.

    New: in the category that day but not on the category's previous
    collection date (on its first date every product is new).  Dropped: in
    the category on its previous collection date but not that day.  The
    previous date comes from a window over the small (category, date)
    table; the comparisons are anti joins on (sku, category, date), a key
    that is unique in F, so no group gathers in one task.
    """
    present = f.select("sku", "category", "collection_date")
    days = present.select("category", "collection_date").distinct()
    by_category = Window.partitionBy("category").orderBy("collection_date")
    steps = days.select("category", "collection_date",
                        F.lag("collection_date").over(by_category).alias("prev_date"),
                        F.lead("collection_date").over(by_category).alias("next_date"))
    seen = present.select(F.col("sku").alias("_sku"), F.col("category").alias("_cat"),
                          F.col("collection_date").alias("_on"))

    def matched(day_col: str):
        return ((F.col("sku") == F.col("_sku")) & (F.col("category") == F.col("_cat"))
                & (F.col(day_col) == F.col("_on")))

    new = (present.join(steps, ["category", "collection_date"])
           .join(seen, matched("prev_date"), "left_anti")
           .groupBy("category", "collection_date").agg(F.count(F.lit(1)).alias("new_skus")))
    dropped = (present.join(steps, ["category", "collection_date"])
               .filter(F.col("next_date").isNotNull())
               .join(seen, matched("next_date"), "left_anti")
               .groupBy("category", F.col("next_date").alias("collection_date"))
               .agg(F.count(F.lit(1)).alias("dropped_skus")))
    counts = present.groupBy("category", "collection_date").agg(F.count(F.lit(1)).alias("sku_count"))
    return (counts.join(new, ["category", "collection_date"], "left")
            .join(dropped, ["category", "collection_date"], "left")
            .fillna(0, ["new_skus", "dropped_skus"])
            .select(F.col("category").alias("category_name"), "collection_date", "sku_count",
                    F.col("new_skus").cast("long"), F.col("dropped_skus").cast("long")))


def price_alerts(f: DataFrame, threshold_pct: float = 20.0) -> DataFrame:
    """Products whose price moved more than ``threshold_pct`` percent since their previous day.

    The change is against the product's previous observed row whatever the
    gap (the per-product window of the daily metrics); moves exactly at the
    threshold are not alerts.  Largest moves first.
    """
    from shelfwatch.operators.metrics import sku_window_columns

    pct = F.col("day_over_day_change_pct")
    # The unrounded move decides; the margin only absorbs binary fractions.
    move = 100 * F.abs(F.col("day_over_day_change")) / F.abs(F.nullif("prior_day_price", F.lit(0.0)))
    moved = sku_window_columns(f).filter(move > threshold_pct + 1e-9)
    return (moved.select("sku", "collection_date", "title", F.col("category").alias("category_name"),
                         "prior_day_price", "current_price", "day_over_day_change_pct",
                         F.when(pct > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
            .orderBy(F.desc(F.abs(pct)), "sku", "collection_date"))


def restated_shortlists(published: DataFrame, final: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Compare each day's shortlist from the rows known then with the one from all rows.

    Both inputs hold the columns of ``discount_depth``; products on neither list are left out.
    """
    key = ["sku", "collection_date"]
    both = published.select(*key, F.col("premium_to_category_median").alias("published_premium")).join(
        final.select(*key, F.col("premium_to_category_median").alias("final_premium")), key, "full")
    was, now = (F.coalesce(F.col(name) > F.lit(threshold), F.lit(False)) for name in ("published_premium", "final_premium"))
    change = F.when(was & now, "kept").when(now, "added").otherwise("dropped")
    return both.where(was | now).select(*key, change.alias("change"), "published_premium", "final_premium")


def cross_shop_prices(f: DataFrame, lowest: float, highest: float) -> DataFrame:
    """Each plausible price against the lowest one that another shop asks for the same book that day.

    A book is a title, however it is spelled; a shop is a product page's address
    before its catalogue.  Each shop's lowest price is found first, so a book
    listed very often never meets itself row by row: besides the lowest price,
    only the lowest of all other shops is needed, for the cheapest shop itself.
    """
    ship_package(f.sparkSession)
    rows = f.where(F.col("current_price").between(lowest, highest)).select(
        "sku", "collection_date", "title", F.substring_index("source_url", "/catalogue/", 1).alias("shop"), "current_price",
        F.nullif(folded("title"), F.lit("")).alias("book"))
    key = ["book", "collection_date"]
    shops = rows.where("book is not null").groupBy(*key, "shop").agg(F.min("current_price").alias("price"))
    offer = F.struct("price", "shop")
    first = shops.groupBy(*key).agg(F.count(F.lit(1)).alias("shops"), F.min(offer).alias("first"))
    second = shops.join(first, key).where("shop != first.shop").groupBy(*key).agg(F.min(offer).alias("second"))
    other = F.when(F.col("shop") == F.col("first.shop"), F.col("second")).otherwise(F.col("first"))
    compared = rows.join(first, key, "left").join(second, key, "left").withColumn("other", other)
    return compared.select(
        "sku", "collection_date", "title", "shop", "current_price", F.coalesce(F.col("shops") - 1, F.lit(0)).alias("other_shops"),
        F.col("other.price").alias("lowest_other_price"), F.col("other.shop").alias("cheapest_other_shop"),
        ((F.col("current_price") - F.col("other.price")) / F.col("other.price")).alias("price_gap"))


def trace_collection_days(pages: DataFrame, observations: DataFrame, f: DataFrame, log: DataFrame) -> DataFrame:
    """For every calendar day: what its archive, observations, facts and latest run hold, and where it stopped."""
    def per_day(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(F.col("collection_date").alias("day")).agg(F.count(F.lit(1)).alias(name))

    runs = log.groupBy(F.col("run_date").alias("day")).agg(
        F.max_by("status", "run_id").alias("run_status"), F.max_by("rows_loaded", "run_id").alias("rows_logged"))
    # Days whose fetches all failed count as found, too.
    archived = pages.groupBy(F.col("collection_date").alias("day")).agg(F.count_if(F.col("status_code") == 200).alias("archived_pages"))
    observed = per_day(observations, "observations")
    found = archived.select("day").union(observed.select("day")).union(runs.select("day"))
    days = found.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    traced = days
    for part in (archived, observed, per_day(f, "fact_rows"), runs):
        traced = traced.join(part, "day", "left")
    stopped = (F.when((F.col("archived_pages") == 0) & (F.col("observations") == 0), "collection").when(F.col("observations") == 0, "extraction")
               .when(F.col("fact_rows") == 0, "loading").when(~F.col("run_status").eqNullSafe("success"), "run"))
    return traced.fillna(0, ["archived_pages", "observations", "fact_rows"]).select(
        "day", "archived_pages", "observations", "fact_rows", "run_status", "rows_logged", stopped.alias("stopped_at"))
