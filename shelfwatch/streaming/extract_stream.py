"""Extract product records continuously as fetched pages reach the archive.

The archive folder is read as a stream of new gzip JSON Lines files (fixed
schema).  Each micro-batch keeps the latest fetch per (collection_date,
url) among its product pages, extracts status-200 pages, and turns other
statuses into error outcomes; the outcomes are upserted into a table keyed
by date and URL where a later fetch replaces an earlier one (ties: greater
html), so repeated or late-arriving records converge to the same table.
The checkpoint lets a stopped stream resume with unread files only.  A batch's
outcomes are put in force in one step, so a stop in the middle of a batch loses
nothing: the batch is read again and merged with the table as it was before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import crawl
from shelfwatch.sources.archive import TIMESTAMP_FORMAT
from shelfwatch.sources.warehouse import Warehouse

OUTCOMES = "page_outcomes"
OUTCOME_COLUMNS = crawl.PRODUCT_COLUMNS + ["fetched_at", "html"]


def outcomes(pages: DataFrame) -> DataFrame:
    """Latest fetch per (date, product URL) and its extraction outcome."""
    latest = crawl.product_pages(crawl.latest_pages(pages))
    ok = crawl.extract_products(latest.filter(F.col("status_code") == 200))
    ok = ok.join(latest.select("collection_date", F.col("url").alias("source_url"),
                               "fetched_at", "html"), ["collection_date", "source_url"])
    failed = latest.filter(F.col("status_code") != 200).select(
        "collection_date", F.col("url").alias("source_url"),
        *[F.lit(None).cast(ok.schema[c].dataType).alias(c) for c in crawl.PRODUCT_COLUMNS[2:-1]],
        F.format_string("status %d", F.col("status_code")).alias("error"), "fetched_at", "html")
    return ok.select(*OUTCOME_COLUMNS).unionByName(failed.select(*OUTCOME_COLUMNS))


def merge_outcomes(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Keep, per key, the outcome of the latest fetch (greater html on equal times)."""
    both = existing.select(*OUTCOME_COLUMNS).unionByName(new.select(*OUTCOME_COLUMNS))
    rest = [c for c in OUTCOME_COLUMNS if c not in ("collection_date", "source_url")]
    best = F.max_by(F.struct(*rest), F.struct("fetched_at", "html"))
    return (both.groupBy("collection_date", "source_url").agg(best.alias("_o"))
            .select("collection_date", "source_url", *[F.col(f"_o.{c}").alias(c) for c in rest]))


def extract_stream(spark: SparkSession, archive_root: str, output_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None):
    """Start an available-now stream of archive files into the outcome table; returns the query.

    ``output_dir`` is the root of a warehouse, which may hold other tables too.
    """
    reader = (spark.readStream.schema(schemas.ARCHIVE_LINE)
              .option("mode", "FAILFAST").option("timestampFormat", TIMESTAMP_FORMAT)
              .option("pathGlobFilter", "*.json*").option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.json(archive_root).withColumn("_path", F.col("_metadata.file_path"))
    folder_date = F.regexp_extract("_path", r"collection_date=(\d{4}-\d{2}-\d{2})", 1)
    file_date = F.regexp_extract("_path", r"(\d{4}-\d{2}-\d{2})\.jsonl\.gz$", 1)
    pages = lines.select(
        F.to_date(F.when(folder_date != "", folder_date).otherwise(file_date)).alias("collection_date"),
        "url", "status_code", "fetched_at", "html")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        warehouse = Warehouse(spark, output_dir)
        new = warehouse.stage_rows(outcomes(batch))
        dates = [row[0] for row in new.select("collection_date").distinct().collect()]
        if dates:
            existing = warehouse.read(OUTCOMES).filter(F.col("collection_date").isin([F.lit(d) for d in dates]))
            warehouse.write_partitions(OUTCOMES, merge_outcomes(existing, new))
        warehouse.drop_staging()

    return (pages.writeStream.foreachBatch(upsert)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def read_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    return Warehouse(spark, output_dir).read(OUTCOMES).select(*crawl.PRODUCT_COLUMNS)
