"""Turn archived pages into price observations, and re-extract whole archives.

``collect_day`` reads one date's archive (fixed schema, a missing date reads
as empty), follows the configured categories' listing chains, extracts
every listed product page, quarantines pages that yield no record and
appends the new observations as new files.  ``reparse_archive`` does the
same for every archived date at once and reloads those dates, without
fetching anything.  ``repair_misread_prices`` does so with prices of a
thousand and more read in full.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.functions.keys import with_sequential_keys
from shelfwatch.operators import crawl, pricing
from shelfwatch.plans.load import load_batch
from shelfwatch.sources import archive
from shelfwatch.sources.warehouse import FACT, Warehouse


def extract_pages(pages: DataFrame, targets: DataFrame, after_seq: int) -> dict[str, DataFrame]:
    """Crawl a page table: observations numbered above ``after_seq`` and extraction errors."""
    crawled = crawl.follow_listings(pages, targets)
    products = crawl.extract_products(crawled["latest"]).checkpoint()
    return {"observations": _numbered_observations(crawled["discovered"], products, after_seq),
            "errors": crawl.extraction_errors(crawled["latest"], products)}


def _numbered_observations(discovered: DataFrame, products: DataFrame, after_seq: int) -> DataFrame:
    paired = crawl.build_observations(discovered, products)
    numbered = with_sequential_keys(paired, "ingest_seq", after_seq,
                                    ["collection_date", "seed_url", "position"])
    return numbered.select(*schemas.OBSERVATION_COLUMNS)


def append_observations(observations: DataFrame, out_dir: str) -> None:
    """Append observations as new Parquet files (never rewriting earlier ones)."""
    observations.write.mode("append").parquet(out_dir)


def quarantine_errors(warehouse: Warehouse, errors: DataFrame) -> None:
    """Replace the extraction-error quarantine of the dates present in ``errors``."""
    warehouse.write_partitions("extraction_errors", errors)


def collect_day(spark: SparkSession, archive_root: str, targets: DataFrame, run_date: dt.date,
                after_seq: int, warehouse: Warehouse | None = None,
                observations_dir: str | None = None) -> DataFrame:
    """The observations of one run date's archive.

    ``after_seq`` is the highest ingest_seq already delivered, so the new
    rows win over earlier deliveries of the same (sku, collection_date).
    """
    pages = archive.read_archive(spark, archive_root, run_date)
    out = extract_pages(pages, targets, after_seq)
    obs = out["observations"].checkpoint()
    if warehouse is not None:
        quarantine_errors(warehouse, out["errors"])
    if observations_dir is not None:
        append_observations(obs, observations_dir)
    return obs


def reparse_archive(spark: SparkSession, archive_root: str, targets: DataFrame,
                    warehouse: Warehouse, observations_dir: str, after_seq: int) -> DataFrame:
    """Re-extract every archived date and reload those dates into the warehouse.

    Returns (collection_date, rows_extracted, pages_failed, fact_rows) per
    archived date.  Rerunning gives the same warehouse: the newer rows carry
    the same values.
    """
    pages = archive.read_archive(spark, archive_root)
    out = extract_pages(pages, targets, after_seq)
    obs = out["observations"].checkpoint()
    errors = out["errors"].checkpoint()
    quarantine_errors(warehouse, errors)
    append_observations(obs, observations_dir)
    dates = [r["collection_date"] for r in pages.select("collection_date").distinct().collect()]
    load_batch(warehouse, obs, dates)
    extracted = obs.groupBy("collection_date").agg(F.count(F.lit(1)).alias("rows_extracted"))
    failed = errors.groupBy("collection_date").agg(F.count(F.lit(1)).alias("pages_failed"))
    facts = (warehouse.read(FACT).filter(F.col("collection_date").isin([F.lit(d) for d in dates]))
             .groupBy("collection_date").agg(F.count(F.lit(1)).alias("fact_rows")))
    all_dates = spark.createDataFrame([(d,) for d in dates], "collection_date date")
    return (all_dates.join(extracted, "collection_date", "left")
            .join(failed, "collection_date", "left").join(facts, "collection_date", "left")
            .fillna(0, ["rows_extracted", "pages_failed", "fact_rows"])
            .select("collection_date", "rows_extracted", "pages_failed", "fact_rows"))


def repair_misread_prices(warehouse: Warehouse, pages: DataFrame, targets: DataFrame,
                          price_feed: Callable[[DataFrame], DataFrame] | None = None,
                          base_categories: DataFrame | None = None) -> DataFrame:
    """Correct archived prices that were read only up to their thousands separator.

    Reads the money fields of every observed product page again, with
    separators, and delivers all observations of the archived dates anew, so
    that their facts take the corrected prices.  ``price_feed`` is given the
    observations and returns known selling prices, which stay; where it has
    none, the selling price follows the corrected list price.  High prices
    are kept, as judging them is left to the quality checks.

    Returns one row per (collection_date, source_url): whether a field was
    misread, and the prices before and after.  A second run with the same feed
    leaves the same facts.
    """
    delivered = delivered_max_seq(warehouse.read(FACT))
    crawled = crawl.follow_listings(pages, targets)
    fields = crawl.product_fields(crawled["latest"]).checkpoint()
    found = _numbered_observations(crawled["discovered"], crawl.typed_products(fields), delivered).checkpoint()

    page = ["collection_date", "source_url"]
    reread = found.join(crawl.grouped_prices(fields), page).withColumns({
        "misread": F.exists(F.array(*(~F.col(name).eqNullSafe(F.col(f"read_{name}")) for name in crawl.MONEY_FIELDS)), lambda changed: changed),
        "list_price_before": F.col("list_price")})
    corrected = reread.withColumns({name: F.col(f"read_{name}") for name in crawl.MONEY_FIELDS} | {
        "list_price": F.col("read_price_incl_tax"), "current_price": F.col("read_price_incl_tax")})
    feed = price_feed(found) if price_feed else None
    corrected = pricing.with_feed_prices(corrected, feed).checkpoint()

    observations = corrected.select(*schemas.OBSERVATION_COLUMNS)
    append_observations(observations, observations_path(warehouse))
    dates = [row[0] for row in pages.select("collection_date").distinct().collect()]
    load_batch(warehouse, observations, dates, base_categories)
    # A page that several listings link has several observations, all alike.
    return corrected.dropDuplicates(page).select(
        *page, "sku", "misread", "list_price_before", "list_price", "current_price")


def delivered_max_seq(observations: DataFrame) -> int:
    return int(observations.agg(F.max("ingest_seq")).first()[0] or 0)


def observations_path(warehouse: Warehouse) -> str:
    return os.path.join(warehouse.root, "incoming_observations")
