"""Merge categories that are spelled in several ways, throughout a warehouse.

Shops write one category as ``Science Fiction``, ``SCIENCE  FICTION`` or with a
no-break space, and each spelling becomes a category of its own, with a median
that compares products with a part of their rivals only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.names import folded
from shelfwatch.operators import dimensions
from shelfwatch.plans.warehouse import FACT_COLUMNS, refuse_violations
from shelfwatch.session import ship_package
from shelfwatch.sources.warehouse import FACT, PRODUCTS, Warehouse

def surviving_categories(categories: DataFrame, fact: DataFrame) -> DataFrame:
    """Each category with the one it becomes: (category_key, category_name, new_key, new_name, variants).

    Of the names that fold to the same, the one with the most fact rows stays,
    and of equal ones the smallest.
    """
    ship_package(categories.sparkSession)
    rows = fact.groupBy("category_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    named = (categories.join(rows, "category_key", "left").withColumn("form", folded("category_name")))
    kept = named.groupBy("form").agg(
        F.min(F.struct((-F.coalesce("fact_rows", F.lit(0))).alias("order"), "category_name", "category_key")).alias("kept"),
        F.array_sort(F.collect_set("category_name")).alias("variants"))
    return named.join(kept, "form").select(
        "category_key", "category_name", F.col("kept.category_key").alias("new_key"), F.col("kept.category_name").alias("new_name"), "variants")


def merge_category_variants(warehouse: Warehouse) -> DataFrame:
    """Merge all spellings of a category into its most used one; one row per category that results.

    Facts and product versions move to the surviving key.  Versions that only
    differ in the spelling become one, which keeps its first version's key.
    What was kept of each day's own category changes too, so later loads build
    on the merged names; spellings that new observations bring are merged by
    the next call.  All tables change in one step, and only dates with a fact
    that moves are rewritten.

    Returns (category_name, variants, fact_rows, product_versions).
    """
    fact, categories, products = (warehouse.read(name) for name in (FACT, "dim_category", PRODUCTS))
    moves = warehouse.stage_rows(surviving_categories(categories, fact))
    if moves.where("category_key != new_key").take(1):
        _move(warehouse, fact, products, moves)
    names = moves.where("category_key = new_key").select("category_key", "category_name", "variants")
    facts = warehouse.read(FACT).groupBy("category_key").agg(F.count(F.lit(1)).alias("fact_rows"))
    versions = warehouse.read(PRODUCTS).groupBy("category_key").agg(F.count(F.lit(1)).alias("product_versions"))
    merged = (names.join(facts, "category_key", "left").join(versions, "category_key", "left").fillna(0)
              .select("category_name", "variants", "fact_rows", "product_versions").collect())
    warehouse.drop_staging()
    return warehouse.spark.createDataFrame(merged, "category_name string, variants array<string>, fact_rows bigint, product_versions bigint")


def _move(warehouse: Warehouse, fact: DataFrame, products: DataFrame, moves: DataFrame) -> None:
    """Rewrite categories, product versions, facts and stored days by ``moves``, and publish them together."""
    new_categories = warehouse.stage("dim_category", moves.where("category_key = new_key"))

    # A version stands for all its days, so merging versions needs no fact.
    spelled = products.join(moves.select("category_key", "new_name"), "category_key")
    starts = spelled.select("sku", F.col("valid_from").alias("collection_date"), "title", F.col("new_name").alias("category"), "rating", "source_url")
    history = (dimensions.product_history(starts).join(products.select("sku", "valid_from", "product_key"), ["sku", "valid_from"])
               .join(new_categories, "category_name"))
    new_products = warehouse.stage(PRODUCTS, history)
    version_moves = dimensions.version_in_force(
        products.select("sku", F.col("valid_from").alias("collection_date"), "product_key"), new_products, carry=("product_key",))

    keyed = (fact.join(moves.select("category_key", "new_key"), "category_key")
             .join(version_moves.select("product_key", F.col("version_product_key").alias("new_product")), "product_key"))
    moved = F.col("new_key") != F.col("category_key")
    dates = [row[0] for row in keyed.where(moved | (F.col("new_product") != F.col("product_key"))).select("collection_date").distinct().collect()]
    on_dates = F.col("collection_date").isin([F.lit(day) for day in dates])
    new_fact = warehouse.stage(FACT, keyed.where(on_dates).withColumns({"category_key": F.col("new_key"), "product_key": F.col("new_product")})
                               .select(*FACT_COLUMNS), ["collection_date"])
    days = warehouse.read("product_days").where(on_dates)
    renamed = days.join(moves.select(F.col("category_name").alias("category"), "new_name"), "category", "left")
    warehouse.stage("product_days", renamed.withColumn("category", F.coalesce("new_name", "category")), ["collection_date"])
    refuse_violations("to merge categories", None, new_fact, new_products, new_categories, warehouse.read("dim_date"))
    warehouse.publish("dim_category", PRODUCTS, FACT, "product_days", drop={PRODUCTS: list(warehouse.version()[PRODUCTS])})
