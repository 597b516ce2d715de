"""Stream newly arrived observation files into the warehouse.

``readStream`` over a folder of observation Parquet files (fixed schema),
``foreachBatch`` into :func:`shelfwatch.plans.load.load_batch`, with a
checkpoint so a stopped ingest resumes with the files that arrived since.
A micro-batch may hold several collection dates, late rows and repeats.
Replayed batches change nothing: the load merges by ``ingest_seq``, and the
per-batch ledger of arrived rows is overwritten by batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.plans.load import load_batch
from shelfwatch.sources.warehouse import FACT, Warehouse


def ledger_path(warehouse: Warehouse) -> str:
    return os.path.join(warehouse.root, "ingest_ledger")


def ingest_stream(spark: SparkSession, incoming_dir: str, warehouse: Warehouse,
                  checkpoint_dir: str, base_categories: DataFrame | None = None,
                  max_files_per_trigger: int | None = None):
    """Start an available-now stream from ``incoming_dir`` into the warehouse; returns the query."""
    reader = spark.readStream.schema(schemas.OBSERVATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(incoming_dir)
    ledger = ledger_path(warehouse)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = warehouse.stage_rows(batch)
        (rows.groupBy("collection_date").agg(F.count(F.lit(1)).alias("rows_in"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(ledger))
        load_batch(warehouse, rows, base_categories=base_categories)

    return (stream.writeStream.foreachBatch(load)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start())


def ingest_summary(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per collection date: observation rows ingested (each batch once) and fact rows."""
    ledger = spark.read.parquet(ledger_path(warehouse))
    arrived = ledger.groupBy("collection_date").agg(F.sum("rows_in").alias("rows_in"))
    facts = warehouse.read(FACT).groupBy("collection_date").agg(
        F.count(F.lit(1)).alias("fact_rows"))
    return (arrived.join(facts, "collection_date", "left").fillna(0, ["fact_rows"])
            .select("collection_date", F.col("rows_in").cast("long"), "fact_rows"))
