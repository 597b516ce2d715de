"""Reduce raw price observations to the daily fact content.

Deliveries can repeat (re-scrapes, late corrections, exact copies).  The
warehouse keeps, per (sku, collection_date), the valid row delivered last:
the one with the highest ``ingest_seq``.  A row is valid when the values the
warehouse requires are present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.schemas import OBSERVATION_COLUMNS

# Required columns, in the order their absence is reported.
REQUIRED_COLUMNS = ["sku", "title", "category", "list_price", "current_price"]


def is_valid() -> Column:
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def latest_observations(observations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (sku, collection_date): its valid row with the highest ingest_seq.

    ``columns`` limits the carried columns (default: all sixteen).  The
    validity filter runs first and the projection follows, so the Parquet
    scan reads only the validity and carried columns.  ``max_by`` is
    aggregated partially before the shuffle, so any number of copies of one
    key collapse map-side and a hot key never lands whole in one task.  Rows
    equal in ingest_seq are copies, so ties do not matter.
    """
    wanted = columns or OBSERVATION_COLUMNS
    cols = [c for c in OBSERVATION_COLUMNS
            if c in wanted and c not in ("sku", "collection_date", "ingest_seq")] + ["ingest_seq"]
    # A row without a date cannot be keyed; stating it here also gives every
    # consumer of F the same filter, so plans that use F twice share its shuffle.
    latest = (
        observations.filter(is_valid() & F.col("collection_date").isNotNull())
        .select("sku", "collection_date", *cols)
        .groupBy("sku", "collection_date")
        .agg(F.max_by(F.struct(*cols), F.col("ingest_seq")).alias("_row"))
    )
    return latest.select("sku", "collection_date", *[F.col(f"_row.{c}").alias(c) for c in cols])


def gathered_by_product(observations: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows as ``latest_observations``, with all days of a product in one partition.

    Later steps that go through each product's days need no further shuffle.
    """
    needed = list(dict.fromkeys([*REQUIRED_COLUMNS, "collection_date", *columns, "ingest_seq"]))
    valid = observations.filter(is_valid() & F.col("collection_date").isNotNull()).select(*needed)
    return latest_observations(sent_to_products(valid), columns)


def sent_to_products(rows: DataFrame) -> DataFrame:
    """Rows dealt to partitions by product.

    They are sorted before they are sent, so that a product's repeated texts lie
    together and compress.  Copies of a row are sent as well, and sorted on disk
    where they are too many for memory.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.sortWithinPartitions("sku", "collection_date").repartition(partitions, "sku")


def rejection_reason() -> Column:
    """The first missing value among title, category and the two prices."""
    reason = F.lit(None).cast("string")
    for name in reversed(REQUIRED_COLUMNS[1:]):
        reason = F.when(F.col(name).isNull(), F.lit(f"null_{name}")).otherwise(reason)
    return reason


def quarantine(observations: DataFrame) -> DataFrame:
    """Every observation (copies included) the warehouse refuses, all columns plus ``reason``.

    A NULL sku cannot be keyed at all and is reported as ``null_sku`` only
    when every other required value is present.
    """
    reason = F.coalesce(rejection_reason(),
                        F.when(F.col("sku").isNull(), F.lit("null_sku")))
    return observations.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def as_published(observations: DataFrame) -> DataFrame:
    """The observations that were known when their day was reported.

    A day was reported before any later day's data came in: it knew the
    deliveries numbered below the first one of all later days.
    """
    days = observations.groupBy("collection_date").agg(F.min("ingest_seq").alias("first"))
    later = Window.orderBy("collection_date").rowsBetween(1, Window.unboundedFollowing)
    cuts = days.select("collection_date", F.min("first").over(later).alias("cut"))
    return observations.join(cuts, "collection_date").where("cut is null or ingest_seq < cut").select(*observations.columns)
