"""The gated daily run: load, check, log, export, then fail if a check failed.

Order matters: the run is logged as ``running`` before anything else, the
day is loaded, the six checks run (all of them, whatever fails), the run's
final row takes the place of that row, the dashboard views are exported, and only then does
the run raise if a check failed.  When loading or checking raises, the run
is logged ``failed`` with zero counts, the exports are still written, and
the error is raised again.  Bad rows that were loaded stay loaded: checks
report, they do not filter.

``run_archive`` starts from archived pages: it extracts and prices all their
observations and then makes such a run for each date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators import pricing, quality, runs
from shelfwatch.plans import collect, load, views
from shelfwatch.sources.warehouse import FACT, Warehouse

SUMMARY_SCHEMA = ("run_date date, rows_in bigint, rows_loaded bigint, rows_rejected bigint, "
                  "checks_passed int, checks_failed int, failed_check_names array<string>, "
                  "status string")


class RunFailed(RuntimeError):
    """A daily run ended failed; ``summary`` holds its one-row outcome."""

    def __init__(self, message: str, summary: DataFrame):
        super().__init__(message)
        self.summary = summary


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def record_run(warehouse: Warehouse, row: DataFrame) -> None:
    """Store a run's row in place of any earlier row of the same run; other runs stay as they are."""
    log = runs.current_runs(warehouse.read("run_log"))
    warehouse.replace("run_log", log.join(row.select("run_id"), "run_id", "left_anti").unionByName(row).coalesce(1))


def next_run_id(warehouse: Warehouse) -> int:
    latest = warehouse.read("run_log").agg(F.max("run_id")).first()[0]
    return int(latest or 0) + 1


def daily_run(warehouse: Warehouse, observations: DataFrame, run_date: dt.date, export_dir: str,
              base_categories: DataFrame | None = None, clock=_utc_now) -> DataFrame:
    """Run one day end to end; returns the one-row summary or raises ``RunFailed``."""
    spark = warehouse.spark
    run_id = next_run_id(warehouse)
    started = clock()
    record_run(warehouse, runs.start_row(spark, run_id, run_date, started))
    rows_in = rows_loaded = rows_rejected = 0
    passed: list[str] = []
    failed: list[str] = []
    error: Exception | None = None
    try:
        result = load.load_day(warehouse, observations, run_date, base_categories).first()
        rows_in, rows_loaded, rows_rejected = (result["rows_in"], result["rows_loaded"],
                                               result["rows_rejected"])
        report = quality.quality_report(warehouse.read(FACT), warehouse.read("dim_product"),
                                        warehouse.read("dim_category"), run_date)
        for r in report.orderBy("check_order").collect():
            (passed if r["passed"] else failed).append(r["name"])
    except Exception as exc:
        error = exc
    finished = clock()
    record_run(warehouse, runs.final_row(
        spark, run_id, run_date, started, finished, rows_in, rows_loaded, passed, failed,
        error is not None))
    views.export_views(spark, warehouse, export_dir)
    if error is not None:
        rows_in = rows_loaded = rows_rejected = 0
        failed = []
    status = "failed" if error is not None or failed else "success"
    summary = spark.createDataFrame(
        [(run_date, rows_in, rows_loaded, rows_rejected, len(passed) if error is None else 0,
          len(failed), failed, status)], SUMMARY_SCHEMA)
    if error is not None:
        raise error
    if failed:
        raise RunFailed(f"run {run_id} for {run_date}: failed checks {failed}", summary)
    return summary


ARCHIVE_SUMMARY_SCHEMA = SUMMARY_SCHEMA.replace("checks_passed int", "priced_from_feed bigint, checks_passed int")


def run_archive(warehouse: Warehouse, pages: DataFrame, targets: DataFrame, export_dir: str,
                price_feed: Callable[[DataFrame], DataFrame] | None = None,
                base_categories: DataFrame | None = None, clock=_utc_now) -> DataFrame:
    """A daily run for each date of archived pages, oldest first; nothing is fetched.

    The pages' observations become the newest deliveries.  ``price_feed`` is
    given them and returns selling prices (``sku, collection_date,
    current_price``), which win over the pages' prices.  Pages that yield no
    record are quarantined and only lack their observation.  Neither a failed
    check nor an error stops the later dates.  Returns one row per date, or
    raises ``RunFailed`` with these rows after the last export if any failed.
    Running it again with the same feed leaves the same facts and dimensions.
    """
    dates = sorted(row[0] for row in pages.select("collection_date").distinct().collect())
    delivered = warehouse.read(FACT).agg(F.max("ingest_seq")).first()[0] or 0
    extracted = collect.extract_pages(pages, targets, delivered)
    found = extracted["observations"].checkpoint()
    collect.quarantine_errors(warehouse, extracted["errors"])
    feed = price_feed(found).checkpoint() if price_feed else None
    observations = pricing.with_feed_prices(found, feed).checkpoint()
    known = pricing.priced_from_feed(found, feed)
    rows, reasons = [], []
    for day in dates:
        try:
            row = daily_run(warehouse, observations, day, export_dir, base_categories, clock).first()
        except RunFailed as failed:
            row = failed.summary.first()
            reasons.append(str(failed))
        except Exception as error:
            row = {"run_date": day, "rows_in": 0, "rows_loaded": 0, "rows_rejected": 0, "checks_passed": 0, "checks_failed": 0,
                   "failed_check_names": [], "status": "failed"}
            reasons.append(f"run for {day}: {error}")
        rows.append((*(row[c] for c in ("run_date", "rows_in", "rows_loaded", "rows_rejected")), known.get(day, 0),
                     *(row[c] for c in ("checks_passed", "checks_failed", "failed_check_names", "status"))))
    summary = warehouse.spark.createDataFrame(rows, ARCHIVE_SUMMARY_SCHEMA)
    if reasons:
        raise RunFailed("; ".join(reasons), summary)
    return summary
