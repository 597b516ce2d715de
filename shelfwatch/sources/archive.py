"""The raw page archive: gzip JSON Lines files, one archive per collection date.

Two layouts are read, both keyed by the date in the path:

* ``<root>/<YYYY-MM-DD>.jsonl.gz`` - one (possibly multi-member) gzip file;
* ``<root>/collection_date=<YYYY-MM-DD>/part-*.json.gz`` - files appended by
  :func:`append_pages`, one new file set per append.

Lines hold ``url, status_code, fetched_at, html``; ``fetched_at`` is ISO-8601
UTC text with microseconds.  The schema is fixed and the read fails on a
malformed line instead of skipping it; blank lines are ignored.  Gzip is not
splittable, so appends write many part files rather than growing one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas

# Microsecond ISO-8601 timestamps with offset, as written and read.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _day(date: dt.date | str | None) -> str:
    if date is None:
        return "*"
    return date.isoformat() if isinstance(date, dt.date) else str(date)


def _read_json(spark: SparkSession, pattern: str) -> DataFrame | None:
    try:
        return (spark.read.schema(schemas.ARCHIVE_LINE)
                .option("mode", "FAILFAST")
                .option("timestampFormat", TIMESTAMP_FORMAT)
                .json(pattern)
                .withColumn("_path", F.col("_metadata.file_path")))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_archive(spark: SparkSession, root: str, date: dt.date | str | None = None) -> DataFrame:
    """Every non-blank archived line of one date (or all dates) as a typed page table.

    A date without an archive reads as no rows.  Repeated lines stay repeated.
    """
    day = _day(date)
    parts = [df for df in (_read_json(spark, os.path.join(root, f"{day}.jsonl.gz")),
                           _read_json(spark, os.path.join(root, f"collection_date={day}", "*")))
             if df is not None]
    if not parts:
        return spark.createDataFrame([], schemas.RAW_PAGES)
    lines = parts[0]
    for more in parts[1:]:
        lines = lines.unionByName(more)
    folder_date = F.regexp_extract(F.col("_path"), r"collection_date=(\d{4}-\d{2}-\d{2})", 1)
    file_date = F.regexp_extract(F.col("_path"), r"(\d{4}-\d{2}-\d{2})\.jsonl\.gz$", 1)
    date_text = F.when(folder_date != "", folder_date).otherwise(file_date)
    return lines.select(F.to_date(date_text).alias("collection_date"), "url", "status_code",
                        "fetched_at", "html")


def append_pages(spark: SparkSession, root: str, date: dt.date, pages: DataFrame) -> DataFrame:
    """Append fetched pages (url, status_code, html) to ``date``'s archive.

    Each page becomes one new line stamped with the current UTC time at
    microsecond precision.  New part files are written next to the existing
    ones, which are never rewritten; nothing is merged or deduplicated.
    Returns the date's archive read back.
    """
    stamped = pages.select("url", F.col("status_code").cast("int"),
                           F.current_timestamp().alias("fetched_at"), "html")
    (stamped.write.mode("append")
     .option("compression", "gzip")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .json(os.path.join(root, f"collection_date={_day(date)}")))
    return read_archive(spark, root, date)


def write_archive(pages: DataFrame, root: str) -> None:
    """Write a page table (with collection_date) as per-date archives under ``root``."""
    (pages.select("collection_date", "url", "status_code", "fetched_at", "html")
     .repartitionByRange("collection_date", "url")
     .write.mode("append").partitionBy("collection_date")
     .option("compression", "gzip")
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .json(root))
