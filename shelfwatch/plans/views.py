"""The nine metric views over a warehouse, and their CSV exports.

The views read the stored tables: the fact supplies prices, its product
version supplies the title and its category key the category name, which
together equal the daily fact content F.  Registering is idempotent
(``createOrReplaceTempView``); re-register after a load so the views list
the new files.
"""

from __future__ import annotations

import os
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators import metrics, reports, runs
from shelfwatch.sources.warehouse import FACT, PRODUCTS, Warehouse

VIEW_NAMES = [
    "v_price_moving_avg", "v_price_change", "v_category_rank", "v_discount_depth",
    "v_price_volatility", "v_sku_daily_metrics", "v_category_overview",
    "v_repricing_shortlist", "v_run_log_status",
]
EXPORTED_VIEWS = ["v_sku_daily_metrics", "v_category_overview", "v_repricing_shortlist",
                  "v_run_log_status"]

# Grows with products times days: written by many tasks, each part with a header of its own.
DIVIDED_EXPORTS = {"v_sku_daily_metrics"}

# CSV dialect of the exports: header row, CRLF line ends, quotes doubled, NULL
# as an empty field, text kept exactly, timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "lineSep": "\r\n", "nullValue": "",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


def priced_rows(warehouse: Warehouse) -> DataFrame:
    """The stored fact shaped like F, but with the product version's key in place of its title."""
    categories = warehouse.read("dim_category").select(
        "category_key", F.col("category_name").alias("category"))
    return warehouse.read(FACT).join(categories, "category_key", "left").select(
        "sku", "collection_date", "product_key", "category", "list_price", "current_price", "currency", "available_count")


def with_titles(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Rows with the title of their product version in place of its key.

    A product's few versions are looked up together by its SKU, so rows that lie
    in partitions by SKU stay there, however large the product dimension is.
    """
    versions = F.map_from_entries(F.collect_list(F.struct("product_key", "title")))
    titles = products.groupBy("sku").agg(versions.alias("_titles"))
    return (rows.join(titles, "sku", "left").withColumn("title", F.try_element_at("_titles", F.col("product_key")))
            .drop("_titles", "product_key"))


def view_frames(warehouse: Warehouse) -> dict[str, DataFrame]:
    priced, products = priced_rows(warehouse), warehouse.read(PRODUCTS)
    f = with_titles(priced, products)
    # Category statistics leave out rows without these; said here, it lets the plan share the histogram's shuffle.
    rated = priced.dropna(subset=["category", "collection_date", "current_price"])
    day = metrics.latest_date(f)
    latest_rows = f.filter(F.col("collection_date") == F.lit(day)) if day else f.filter(F.lit(False))
    return {
        "v_price_moving_avg": metrics.price_moving_avg(f),
        "v_price_change": metrics.price_change(f),
        "v_category_rank": metrics.category_rank(f),
        "v_discount_depth": metrics.discount_depth(f),
        "v_price_volatility": metrics.price_volatility(f),
        "v_sku_daily_metrics": with_titles(metrics.with_daily_metrics(rated), products).select(*metrics.SKU_DAILY_METRICS_COLUMNS),
        "v_category_overview": metrics.category_overview(f, warehouse.read("dim_category")),
        "v_repricing_shortlist": metrics.repricing_shortlist_for(latest_rows),
        "v_run_log_status": reports.run_log_status(runs.current_runs(warehouse.read("run_log"))),
    }


def register_views(spark: SparkSession, warehouse: Warehouse) -> list[str]:
    """Register the nine views by name; running it again replaces them.

    They are registered anew after every change of the warehouse made in this
    process, through whichever object, and so follow its tables and its latest
    date.  After a load by another process, call this again.
    """
    root = warehouse.root

    def refresh() -> None:
        for name, df in view_frames(Warehouse(spark, root)).items():
            df.createOrReplaceTempView(name)

    refresh()
    warehouse.on_change("views", refresh)
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    counts = [(name, spark.sql(f"SELECT count(*) AS n FROM {name}").first()["n"]) for name in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def export_views(spark: SparkSession, warehouse: Warehouse, export_dir: str,
                 divided: Collection[str] = frozenset(DIVIDED_EXPORTS)) -> DataFrame:
    """Write the four dashboard views as CSV, replacing earlier exports.

    One output folder per view (``<export_dir>/<view>.csv``), which holds one
    file with one header row.  Only views named in ``divided`` are written as
    several such files; pass an empty collection where a reader needs one file
    of every view and the warehouse is small.
    Returns (view_name, rows_written); the count is observed during the write
    itself, so no file is read back.
    """
    frames = view_frames(warehouse)
    written = []
    for name in EXPORTED_VIEWS:
        df = frames[name]
        if name not in divided:
            df = df.coalesce(1)
        path = os.path.join(export_dir, f"{name}.csv")
        rows = Observation(f"export_{name}")
        (df.observe(rows, F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
        written.append((name, int(rows.get["n"])))
    return spark.createDataFrame(written, "view_name string, rows_written bigint")


def read_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an export back with the same dialect and the view's schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
