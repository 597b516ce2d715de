"""Typed readers for the input tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.session import configure

INPUT_SCHEMAS = {
    "price_observations": schemas.OBSERVATIONS,
    "raw_pages": schemas.RAW_PAGES,
    "crawl_targets": schemas.CRAWL_TARGETS,
    "dim_category": schemas.DIM_CATEGORY,
    "run_log": schemas.RUN_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and cast it to the fixed schema.

    The projection by name keeps column pruning and filter pushdown: only
    the columns a plan uses reach the Parquet scan.  The session's SQL
    settings the jobs rely on (UTC time zone, adaptive execution, dynamic
    partition overwrite) are applied first.
    """
    configure(spark)
    schema = INPUT_SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "price_observations")


def raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_pages")


def crawl_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "crawl_targets")


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "dim_category")


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "run_log")
