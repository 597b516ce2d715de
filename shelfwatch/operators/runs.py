"""The run log: one row per run.

A run is logged as ``running`` when it starts, and that row gives way to its
final one when it ends.  Where a log holds both, as those of earlier versions
do, the row with a finish time counts.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas

RUN_COLUMNS = [f.name for f in schemas.RUN_LOG.fields]


def current_runs(events: DataFrame) -> DataFrame:
    """One row per run_id: its final row if it has one, else its start row."""
    rank = F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"),
                    (F.col("status") != "running"))
    cols = [c for c in RUN_COLUMNS if c != "run_id"]
    return (events.groupBy("run_id").agg(F.max_by(F.struct(*cols), rank).alias("_r"))
            .select("run_id", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def failed_dates(log: DataFrame) -> list[dt.date]:
    """Dates whose latest run failed; a rerun that succeeded or is still under way clears a date."""
    latest = current_runs(log).groupBy("run_date").agg(F.max_by("status", "run_id").alias("status"))
    return sorted(row["run_date"] for row in latest.where("status = 'failed'").collect())


def failed_names_json(names: list[str]) -> str:
    """JSON array text of check names, a comma and a space between items."""
    return json.dumps(list(names))


def start_row(spark: SparkSession, run_id: int, run_date: dt.date, started_at: dt.datetime) -> DataFrame:
    row = (run_id, run_date, started_at, None, 0, 0, 0, 0, 0, None, "running", None)
    return spark.createDataFrame([row], schemas.RUN_LOG)


def final_row(spark: SparkSession, run_id: int, run_date: dt.date, started_at: dt.datetime,
              finished_at: dt.datetime, rows_in: int, rows_loaded: int,
              passed: list[str] | None, failed: list[str] | None, error: bool) -> DataFrame:
    """The final state of a run: counts, check outcomes, failed names, status, duration."""
    if error:
        rows_in = rows_loaded = 0
        passed, failed = [], []
    passed, failed = passed or [], failed or []
    status = "failed" if error or failed else "success"
    duration = (finished_at - started_at).total_seconds()
    row = (run_id, run_date, started_at, finished_at, int(rows_in), int(rows_loaded),
           int(rows_in) - int(rows_loaded), len(passed), len(failed), failed_names_json(failed),
           status, duration)
    return spark.createDataFrame([row], schemas.RUN_LOG)
