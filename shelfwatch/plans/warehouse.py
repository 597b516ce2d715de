"""Build the star schema from observations, and read it back with natural keys.

Order of work: quarantine refused rows, reduce to F, derive the dimensions
(categories, dates, type-2 products), look up each fact's keys, stage every
table, count constraint violations on the staged data, and only then
publish dimensions before the fact.  A stop at any point leaves either the
old tables or tables a rerun reproduces.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.operators import dimensions, observations
from shelfwatch.sources.warehouse import FACT, PRODUCTS, Warehouse

FACT_COLUMNS = ["sku", "collection_date", "product_key", "category_key", "list_price",
                "current_price", "currency", "available_count", "loaded_at", "ingest_seq"]
# What the warehouse keeps of a product's day.
DAY_COLUMNS = ["sku", "collection_date", "title", "category", "rating", "source_url",
               "list_price", "current_price", "currency", "available_count", "ingest_seq"]


class ConstraintViolation(RuntimeError):
    pass


def fact_rows(f: DataFrame, dim_product: DataFrame, dim_category: DataFrame,
              loaded_at: dt.datetime | None = None) -> DataFrame:
    """Key each F row: category key by name, product key of the version in force.

    ``f`` has numbered versions.  The keys of a product's versions are
    consecutive, so its first key and the version's number give the row's key.
    """
    first_keys = dim_product.groupBy("sku").agg(F.min("product_key").alias("_first"))
    keyed = f.join(first_keys, "sku", "left").withColumn("product_key", F.col("_first") + F.col("version") - 1)
    keyed = keyed.join(dim_category.select(F.col("category_name").alias("category"), "category_key"), "category", "left")
    stamp = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    return keyed.withColumn("loaded_at", stamp).select(*FACT_COLUMNS)


def keyed_history(history: DataFrame, dim_category: DataFrame, start_after: int = 0) -> DataFrame:
    """Product versions with surrogate product keys and their category keys."""
    keyed = dimensions.assign_product_keys(history, start_after)
    return keyed.join(dim_category, "category_name", "left")


def refuse_violations(what: str, raw: DataFrame | None, fact: DataFrame, dim_product: DataFrame,
                      dim_category: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Raise ``ConstraintViolation`` if staged tables break a rule; refused input rows do not count."""
    counts = constraint_counts(raw, fact, dim_product, dim_category, dim_date)
    broken = [r for r in counts.collect() if r["rule"] != "null_required" and r["violations"]]
    if broken:
        raise ConstraintViolation(f"refusing {what}: {broken}")
    return counts


def constraint_counts(raw: DataFrame | None, fact: DataFrame, dim_product: DataFrame,
                      dim_category: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The seven constraint rules and their violation counts (one row each).

    The three dangling-key rules share one pass over the fact (left joins to
    the distinct keys of each dimension); duplicate keys are one aggregate
    per table.  Only seven numbers reach the Spark driver.
    """
    null_required = raw.filter(~observations.is_valid()).count() if raw else 0

    def dup_keys(df: DataFrame, cols) -> int:
        return df.groupBy(*cols).count().filter(F.col("count") > 1).count()

    def present(dim: DataFrame, dim_col: str, col: str, flag: str) -> DataFrame:
        return dim.select(F.col(dim_col).alias(col)).distinct().withColumn(flag, F.lit(True))

    keyed = (fact.join(present(dim_product, "product_key", "product_key", "_p"), "product_key", "left")
             .join(present(dim_category, "category_key", "category_key", "_c"), "category_key", "left")
             .join(present(dim_date, "date_key", "collection_date", "_d"), "collection_date", "left"))
    dangling = keyed.agg(F.count_if(F.col("_p").isNull()).alias("p"),
                         F.count_if(F.col("_c").isNull()).alias("c"),
                         F.count_if(F.col("_d").isNull()).alias("d")).first()
    counts = [
        ("null_required", null_required),
        ("duplicate_fact_key", dup_keys(fact, ["sku", "collection_date"])),
        ("duplicate_product_version", dup_keys(dim_product, ["sku", "valid_from"])),
        ("duplicate_category_name", dup_keys(dim_category, ["category_name"])),
        ("dangling_product", int(dangling["p"])),
        ("dangling_category", int(dangling["c"])),
        ("dangling_date", int(dangling["d"])),
    ]
    spark = fact.sparkSession
    return spark.createDataFrame(counts, "rule string, violations bigint")


def build_warehouse(raw: DataFrame, existing_categories: DataFrame, warehouse: Warehouse,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
    """Build all tables from all observations; returns the constraint counts.

    F is persisted (memory and disk) because the three dimensions and the
    fact all derive from it; a lost executor recomputes its blocks.  It holds
    each product's days together, so history, keys and the search for duplicate
    facts do not shuffle it again.
    """
    warehouse.stage("quarantine", observations.quarantine(raw), ["collection_date"])
    f = (dimensions.numbered_versions(observations.gathered_by_product(raw, DAY_COLUMNS))
         .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        dim_category = warehouse.stage(
            "dim_category", dimensions.dim_category_upsert(existing_categories, f))
        dim_date = warehouse.stage(
            "dim_date", dimensions.merge_dim_date(warehouse.read("dim_date"), f))
        dim_product = warehouse.stage(
            PRODUCTS, keyed_history(dimensions.product_history(f), dim_category))
        fact = fact_rows(f, dim_product, dim_category, loaded_at)
        counts = refuse_violations("to write", raw, fact, dim_product, dim_category, dim_date)
        warehouse.stage(FACT, fact, ["collection_date"])
        warehouse.stage("product_days", f, ["collection_date"])
        warehouse.publish("quarantine", "dim_category", "dim_date", PRODUCTS, FACT, "product_days",
                          drop={PRODUCTS: list(warehouse.version().get(PRODUCTS, {}))})
        warehouse.drop_staging()
        return counts
    finally:
        f.unpersist()


def fact_with_natural_keys(warehouse: Warehouse) -> DataFrame:
    """The stored fact with its surrogate keys replaced by natural values."""
    fact = warehouse.read(FACT)
    products = warehouse.read("dim_product").select(
        "product_key", F.col("valid_from").alias("version_valid_from"))
    categories = warehouse.read("dim_category")
    out = fact.join(products, "product_key", "left").join(categories, "category_key", "left")
    return out.select("sku", "collection_date", "category_name", "version_valid_from",
                      "list_price", "current_price", "currency", "available_count")
