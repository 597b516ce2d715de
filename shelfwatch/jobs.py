"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables as ``<name>.parquet``
(``price_observations``, ``raw_pages``, ``crawl_targets``, ``dim_category``,
``run_log``).  Jobs that build or load a warehouse write it under a fresh
folder of the session's shared checkpoint root (``spark.checkpoint.dir``)
unless a warehouse root is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import metrics, observations as obs_ops
from shelfwatch.sources import tables


def latest_observations(spark: SparkSession, data_dir: str,
                        columns: list[str] | None = None) -> DataFrame:
    """F: one valid row per (sku, collection_date), the latest delivery winning.

    ``columns`` names the columns a consumer needs, so the scan reads no others.
    """
    return obs_ops.latest_observations(tables.observations(spark, data_dir), columns)


# Columns each metric family reads from F.
PRICE_ONLY = ["current_price"]
CATEGORY_PRICE = ["category", "current_price"]
DISCOUNT = ["category", "list_price", "current_price"]
WIDE = ["title", "category", "list_price", "current_price", "available_count"]


def observation_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Observations the warehouse refuses, with the first missing value as reason.

    The refused rows, all columns and the reason, are written to the
    quarantine table of a warehouse (default: a new one) before they are
    returned.
    """
    from shelfwatch.session import scratch_dir
    from shelfwatch.sources.warehouse import Warehouse
    wh = Warehouse(spark, root or scratch_dir(spark, "warehouse"))
    wh.write_partitions("quarantine", obs_ops.quarantine(tables.observations(spark, data_dir)))
    wh.drop_staging()
    return (wh.read("quarantine").filter(F.col("reason") != "null_sku")
            .select("sku", "collection_date", "ingest_seq", "reason"))


def price_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_moving_avg(latest_observations(spark, data_dir, PRICE_ONLY))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_change(latest_observations(spark, data_dir, PRICE_ONLY))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_volatility(latest_observations(spark, data_dir, PRICE_ONLY))


def category_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_rank(latest_observations(spark, data_dir, CATEGORY_PRICE))


def category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_median(latest_observations(spark, data_dir, CATEGORY_PRICE))


def discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.discount_depth(latest_observations(spark, data_dir, DISCOUNT))


def sku_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sku_daily_metrics(latest_observations(spark, data_dir, WIDE))


def newest_collection_date(spark: SparkSession, data_dir: str) -> dt.date | None:
    """The latest collection date among valid observations (one scalar).

    Only the date column is read in full; the other columns are looked at on
    the newest date alone, and on earlier ones while it has no valid row.
    """
    raw = tables.observations(spark, data_dir)
    day = raw.agg(F.max("collection_date")).first()[0]
    while day is not None and raw.filter((F.col("collection_date") == F.lit(day)) & obs_ops.is_valid()).isEmpty():
        day = raw.filter(F.col("collection_date") < F.lit(day)).agg(F.max("collection_date")).first()[0]
    return day


def repricing_shortlist(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Products priced more than ``threshold`` above their category median on the latest day.

    The latest date is found first and pushed into the Parquet scan as a
    literal, so only that day's observations are read and reduced.
    """
    day = newest_collection_date(spark, data_dir)
    raw = tables.observations(spark, data_dir)
    if day is None:
        raw = raw.filter(F.lit(False))
    else:
        raw = raw.filter(F.col("collection_date") == F.lit(day))
    return metrics.repricing_shortlist_for(obs_ops.latest_observations(raw, WIDE), threshold)


def category_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators.dimensions import dim_category_upsert
    f = latest_observations(spark, data_dir, CATEGORY_PRICE)
    dim = dim_category_upsert(tables.dim_category(spark, data_dir), f)
    return metrics.category_overview(f, dim)


# --- warehouse ------------------------------------------------------------

_BUILT: dict[tuple, str] = {}


def built_warehouse(spark: SparkSession, data_dir: str, root: str | None = None):
    """The warehouse built from all observations of ``data_dir``.

    Without ``root`` the build goes to a fresh folder under the shared
    checkpoint root; later jobs of the application reuse it while the input
    files stay the same.  They only read it: a job that loads more gives a root.
    """
    from shelfwatch.plans.warehouse import build_warehouse
    from shelfwatch.session import scratch_dir
    from shelfwatch.sources.files import content_state
    from shelfwatch.sources.warehouse import Warehouse

    memo_key = (spark.sparkContext.applicationId, data_dir, *(
        content_state(spark, f"{data_dir}/{name}.parquet") for name in ("price_observations", "dim_category", "run_log")))
    own_root = root is None
    if own_root and memo_key in _BUILT:
        return Warehouse(spark, _BUILT[memo_key])
    root = root or scratch_dir(spark, "warehouse")
    wh = Warehouse(spark, root)
    build_warehouse(tables.observations(spark, data_dir), tables.dim_category(spark, data_dir), wh)
    wh.replace("run_log", tables.run_log(spark, data_dir))
    if own_root:
        _BUILT[memo_key] = root
    return wh


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from all observations; the fact with natural keys."""
    from shelfwatch.plans.warehouse import fact_with_natural_keys
    return fact_with_natural_keys(built_warehouse(spark, data_dir))


def warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the five stored warehouse tables."""
    return built_warehouse(spark, data_dir).row_counts()


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven constraint rules counted over the observations and the built warehouse."""
    from shelfwatch.plans.warehouse import constraint_counts
    wh = built_warehouse(spark, data_dir)
    return constraint_counts(tables.observations(spark, data_dir), wh.read("fact_price_daily"),
                             wh.read("dim_product"), wh.read("dim_category"), wh.read("dim_date"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators.dimensions import dim_date as build
    return build(latest_observations(spark, data_dir, ["collection_date"]))


def dim_category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators.dimensions import dim_category_upsert as upsert
    return upsert(tables.dim_category(spark, data_dir),
                  latest_observations(spark, data_dir, ["category"]))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators.dimensions import product_history as history
    return history(latest_observations(spark, data_dir, ["title", "category", "rating", "source_url"]))


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each F row's category and the valid_from of the product version in force that day."""
    from shelfwatch.operators.dimensions import (dim_category_upsert as upsert,
                                                 product_history as history, version_in_force)
    f = latest_observations(spark, data_dir, ["title", "category", "rating", "source_url"])
    cats = upsert(tables.dim_category(spark, data_dir), f)
    keyed = version_in_force(f.select("sku", "collection_date", "category"), history(f))
    keyed = keyed.join(cats.withColumnRenamed("category_name", "category"), "category", "left")
    named = keyed.select("sku", "collection_date", "category_key", "version_valid_from").join(cats, "category_key", "left")
    return named.select("sku", "collection_date", "category_name", "version_valid_from")


# --- quality checks ---------------------------------------------------------

def _report(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    from shelfwatch.operators.quality import quality_report as report
    wh = built_warehouse(spark, data_dir)
    if run_date is None:
        run_date = newest_collection_date(spark, data_dir)
    return report(wh.read("fact_price_daily"), wh.read("dim_product"), wh.read("dim_category"),
                  run_date)


def quality_report(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The six checks for a run date (default: the newest collection date)."""
    return _report(spark, data_dir, run_date).select(
        "check_order", "name", "passed", "observed", "detail")


def _one_check(name: str):
    def job(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
        return (_report(spark, data_dir, run_date).filter(F.col("name") == name)
                .select("name", "passed", "observed", "detail"))
    job.__name__ = f"check_{name}"
    job.__doc__ = f"The '{name}' quality check for a run date (default: the newest date)."
    return job


check_no_nulls_in_required_columns = _one_check("no_nulls_in_required_columns")
check_price_within_plausible_range = _one_check("price_within_plausible_range")
check_freshness = _one_check("freshness")
check_row_count_drift = _one_check("row_count_drift")
check_no_duplicate_natural_keys = _one_check("no_duplicate_natural_keys")
check_referential_integrity = _one_check("referential_integrity")


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six checks backfilled for every loaded collection date."""
    from shelfwatch.operators.quality import quality_history as history
    wh = built_warehouse(spark, data_dir)
    return history(wh.read("fact_price_daily"), wh.read("dim_product"), wh.read("dim_category"))


# --- page archive and extraction ---------------------------------------------

def _latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.latest_pages(tables.raw_pages(spark, data_dir))


def latest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One archived fetch per (collection_date, url): the last one."""
    return _latest_pages(spark, data_dir)


def archive_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.archive_fetch_summary(tables.raw_pages(spark, data_dir))


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.extract_listing_links(_latest_pages(spark, data_dir))


def seed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.seed_urls(tables.crawl_targets(spark, data_dir))


def resolve_links(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.resolve_links(crawl.extract_listing_links(_latest_pages(spark, data_dir)))


def discover_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product URLs of every configured category's archived listing chain, per date."""
    from shelfwatch.operators import crawl
    return crawl.follow_listings(tables.raw_pages(spark, data_dir), tables.crawl_targets(spark, data_dir))["discovered"]


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    return crawl.extract_products(_latest_pages(spark, data_dir))


def extraction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import crawl
    latest = _latest_pages(spark, data_dir)
    return crawl.extraction_errors(latest, crawl.extract_products(latest))


def build_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price observations of every discovered product URL whose latest page extracts cleanly."""
    from shelfwatch.plans.collect import extract_pages
    return extract_pages(tables.raw_pages(spark, data_dir), tables.crawl_targets(spark, data_dir), 0)["observations"]


def priced_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived pages' observations, sold at each product's last known price where there is one."""
    from shelfwatch.operators import pricing
    found = build_observations(spark, data_dir)
    return pricing.with_feed_prices(found, pricing.last_known_prices(latest_observations(spark, data_dir, PRICE_ONLY), found))


def pending_urls(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """URLs the crawl of a date still needs (default: the newest archive date)."""
    from shelfwatch.operators import crawl
    pages = tables.raw_pages(spark, data_dir)
    if run_date is None:
        run_date = pages.agg(F.max("collection_date")).first()[0]
    day_pages = pages.filter(F.col("collection_date") == F.lit(run_date))
    parts = crawl.follow_listings(day_pages, tables.crawl_targets(spark, data_dir))
    return crawl.pending_urls(parts["seeds"], parts["chains"], parts["resolved"], day_pages,
                              run_date)


# --- dashboard reports, views and exports -------------------------------------

def run_log_status(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.run_log_status(tables.run_log(spark, data_dir))


def run_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.run_failure_breakdown(tables.run_log(spark, data_dir))


def category_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.category_latest_snapshot(category_overview(spark, data_dir),
                                            newest_collection_date(spark, data_dir))


def sku_latest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.sku_latest_kpis(sku_daily_metrics(spark, data_dir))


def most_observed_title(spark: SparkSession, data_dir: str) -> str | None:
    """The title with the most daily rows (ties: the smallest title), one scalar."""
    f = latest_observations(spark, data_dir, ["title"])
    row = (f.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("title")).first())
    return row["title"] if row else None


def sku_price_history(spark: SparkSession, data_dir: str, title: str | None = None) -> DataFrame:
    """Price history of a title (default: the most observed title)."""
    if title is None:
        title = most_observed_title(spark, data_dir)
    return metrics.title_price_history(latest_observations(spark, data_dir, WIDE), title)


def shortlist_top_n(spark: SparkSession, data_dir: str, n: int = 20,
                    category: str | None = None) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.shortlist_top_n(repricing_shortlist(spark, data_dir), n, category)


def shortlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.shortlist_history(sku_daily_metrics(spark, data_dir))


def persistent_overpricing(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """How long each product stayed priced more than ``threshold`` above its category's median."""
    return metrics.overpriced_spells(discount_depth(spark, data_dir), newest_collection_date(spark, data_dir), threshold)


def like_for_like_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's price level, from plausible prices of products listed before and after."""
    from shelfwatch.operators.quality import PRICE_MAX, PRICE_MIN
    return metrics.like_for_like_index(latest_observations(spark, data_dir, CATEGORY_PRICE), PRICE_MIN, PRICE_MAX)


def shortlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    day = newest_collection_date(spark, data_dir)
    shortlisted = repricing_shortlist(spark, data_dir).count()
    on_date = 0
    if day is not None:
        raw = tables.observations(spark, data_dir).filter(F.col("collection_date") == F.lit(day))
        on_date = obs_ops.latest_observations(raw).count()
    return reports.shortlist_summary(spark, day, shortlisted, on_date)


def approx_category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfwatch.operators import reports
    return reports.approx_category_median(latest_observations(spark, data_dir, CATEGORY_PRICE))


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the nine metric views over the built warehouse; their row counts."""
    from shelfwatch.plans.views import register_views, view_row_counts
    names = register_views(spark, built_warehouse(spark, data_dir))
    return view_row_counts(spark, names)


def export_views_csv(spark: SparkSession, data_dir: str, export_dir: str | None = None) -> DataFrame:
    """Export the four dashboard views as CSV; rows written per view."""
    from shelfwatch.plans.views import export_views
    from shelfwatch.session import scratch_dir
    export_dir = export_dir or scratch_dir(spark, "exports")
    return export_views(spark, built_warehouse(spark, data_dir), export_dir)


# --- incremental loads ------------------------------------------------------------

def _warehouse_before(spark: SparkSession, data_dir: str, run_date: dt.date):
    """A new warehouse built from every observation dated before ``run_date``."""
    from shelfwatch.plans.warehouse import build_warehouse
    from shelfwatch.session import scratch_dir
    from shelfwatch.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch_dir(spark, "warehouse"))
    earlier = tables.observations(spark, data_dir).filter(F.col("collection_date") < F.lit(run_date))
    build_warehouse(earlier, tables.dim_category(spark, data_dir), wh)
    return wh


def load_day(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Load one run date (default: the newest) on top of a warehouse of all earlier dates."""
    from shelfwatch.plans.load import load_day as load
    run_date = run_date or newest_collection_date(spark, data_dir)
    wh = _warehouse_before(spark, data_dir, run_date)
    return load(wh, tables.observations(spark, data_dir), run_date,
                base_categories=tables.dim_category(spark, data_dir))


def dim_product_scd2(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The product dimension after merging one run date (default: the newest) into the
    dimension of all earlier dates."""
    from shelfwatch.operators.dimensions import PRODUCT_HISTORY_COLUMNS
    from shelfwatch.plans.load import load_day as load
    run_date = run_date or newest_collection_date(spark, data_dir)
    wh = _warehouse_before(spark, data_dir, run_date)
    load(wh, tables.observations(spark, data_dir), run_date,
         base_categories=tables.dim_category(spark, data_dir))
    return wh.read("dim_product").select(*PRODUCT_HISTORY_COLUMNS)


def retract_failed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the dates whose latest run failed out of the warehouse; the facts that remain."""
    from shelfwatch.operators.runs import failed_dates
    from shelfwatch.plans.load import retract_dates
    from shelfwatch.plans.warehouse import fact_with_natural_keys
    from shelfwatch.session import scratch_dir
    wh = built_warehouse(spark, data_dir, root=scratch_dir(spark, "warehouse"))
    retract_dates(wh, failed_dates(wh.read("run_log")))
    return fact_with_natural_keys(wh)


def merge_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge categories that differ in case, white space or Unicode form; one row per category."""
    from shelfwatch.plans.categories import merge_category_variants as merge
    from shelfwatch.session import scratch_dir
    return merge(built_warehouse(spark, data_dir, root=scratch_dir(spark, "warehouse")))


# --- daily runs -------------------------------------------------------------------

def _daily(spark: SparkSession, data_dir: str, run_date: dt.date | None):
    from shelfwatch.plans.daily import RunFailed, daily_run as run
    from shelfwatch.session import scratch_dir
    run_date = run_date or newest_collection_date(spark, data_dir)
    wh = _warehouse_before(spark, data_dir, run_date)
    wh.replace("run_log", tables.run_log(spark, data_dir))
    try:
        summary = run(wh, tables.observations(spark, data_dir), run_date,
                      scratch_dir(spark, "exports"), tables.dim_category(spark, data_dir))
    except RunFailed as failed:
        summary = failed.summary
    return wh, summary


def daily_run(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The gated daily run of a date (default: the newest) over the earlier dates' warehouse.

    The library run raises after logging and exporting when a check fails;
    this job reports that outcome as its summary row (status 'failed').
    """
    return _daily(spark, data_dir, run_date)[1]


def daily_run_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """From archived pages to dashboard exports: a daily run for each archived date, oldest first.

    Runs on a warehouse of all observations; selling prices are the last known
    ones.  Failed dates are reported as rows with status 'failed'.
    """
    from shelfwatch.operators.pricing import last_known_prices
    from shelfwatch.plans.daily import RunFailed, run_archive
    from shelfwatch.session import scratch_dir
    wh = built_warehouse(spark, data_dir, root=scratch_dir(spark, "warehouse"))
    known = latest_observations(spark, data_dir, PRICE_ONLY)
    try:
        return run_archive(wh, tables.raw_pages(spark, data_dir), tables.crawl_targets(spark, data_dir), scratch_dir(spark, "exports"),
                           lambda found: last_known_prices(known, found), tables.dim_category(spark, data_dir))
    except RunFailed as failed:
        return failed.summary


def repair_misread_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived prices of a thousand and more, read in full and reloaded: each page's prices before and after.

    Runs on a warehouse of all observations; selling prices are the last known
    ones.
    """
    from shelfwatch.operators.pricing import last_known_prices
    from shelfwatch.plans import collect
    from shelfwatch.session import scratch_dir
    wh = built_warehouse(spark, data_dir, root=scratch_dir(spark, "warehouse"))
    known = latest_observations(spark, data_dir, PRICE_ONLY)
    return collect.repair_misread_prices(wh, tables.raw_pages(spark, data_dir), tables.crawl_targets(spark, data_dir),
                                         lambda found: last_known_prices(known, found), tables.dim_category(spark, data_dir))


def run_log_record(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The run log's final row for a daily run of a date (default: the newest)."""
    from shelfwatch.operators.runs import current_runs
    wh, _ = _daily(spark, data_dir, run_date)
    log = current_runs(wh.read("run_log"))
    newest = log.agg(F.max("run_id")).first()[0]
    return log.filter(F.col("run_id") == F.lit(newest))


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and day: products listed, newly listed and dropped since its previous day."""
    from shelfwatch.operators import reports
    return reports.assortment_changes(latest_observations(spark, data_dir, ["category"]))


def price_alerts(spark: SparkSession, data_dir: str, threshold_pct: float = 20.0) -> DataFrame:
    """Day-over-day price moves beyond ``threshold_pct`` percent, largest first."""
    from shelfwatch.operators import reports
    return reports.price_alerts(latest_observations(spark, data_dir, ["title", "category", "current_price"]),
                                threshold_pct)


def restated_shortlists(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """How late and corrected deliveries changed each day's shortlist after it was published."""
    from shelfwatch.operators import reports
    known = obs_ops.latest_observations(obs_ops.as_published(tables.observations(spark, data_dir)), DISCOUNT)
    return reports.restated_shortlists(metrics.discount_depth(known), discount_depth(spark, data_dir), threshold)


def cross_shop_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each product stands against other shops that sell the same book that day."""
    from shelfwatch.operators import reports
    from shelfwatch.operators.quality import PRICE_MAX, PRICE_MIN
    return reports.cross_shop_prices(latest_observations(spark, data_dir, ["title", "source_url", "current_price"]), PRICE_MIN, PRICE_MAX)


def trace_collection_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each calendar day's data stopped on its way from the page archive to the run log."""
    from shelfwatch.operators import reports
    return reports.trace_collection_days(_latest_pages(spark, data_dir), tables.observations(spark, data_dir),
                                         latest_observations(spark, data_dir, ["collection_date"]), tables.run_log(spark, data_dir))


def overpricing_sales_effect(spark: SparkSession, data_dir: str, threshold: float = 0.15) -> DataFrame:
    """Whether products priced far above their category's median sell slower than the rest of it."""
    columns = [*DISCOUNT, "available_count", "availability_text"]
    return metrics.overpricing_sales_effect(latest_observations(spark, data_dir, columns), threshold)
