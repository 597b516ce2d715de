"""Prepare a session for Python tasks over whole texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwatch.session import ship_package


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and keep batches small, as single texts may be very long."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
