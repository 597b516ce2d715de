"""Warehouse dimensions: calendar, categories and type-2 product history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.calendar import calendar_columns
from shelfwatch.functions.keys import with_sequential_keys

PRODUCT_HISTORY_COLUMNS = ["sku", "title", "category_name", "rating", "source_url",
                           "valid_from", "valid_to", "is_current"]


def dim_date(dates: DataFrame, date_col: str = "collection_date") -> DataFrame:
    """One calendar row per distinct date."""
    return calendar_columns(dates.select(F.col(date_col).alias("date_key")).distinct(), "date_key")


def merge_dim_date(existing: DataFrame, dates: DataFrame, date_col: str = "collection_date") -> DataFrame:
    """Existing calendar rows unchanged, plus rows for dates not yet present."""
    new_rows = dim_date(dates, date_col).join(existing.select("date_key"), "date_key", "left_anti")
    return existing.unionByName(new_rows)


def dim_category_upsert(existing: DataFrame, names: DataFrame, name_col: str = "category") -> DataFrame:
    """Existing (category_key, category_name) rows plus one new key per unseen name.

    Names compare exactly.  New keys are consecutive, ordered by name, and
    greater than every existing key, so existing keys never change and a
    rerun adds nothing.
    """
    incoming = (names.select(F.col(name_col).alias("category_name"))
                .filter(F.col("category_name").isNotNull()).distinct())
    unseen = incoming.join(existing.select("category_name"), "category_name", "left_anti")
    max_key = existing.agg(F.max("category_key")).first()[0] or 0
    keyed = with_sequential_keys(unseen, "category_key", max_key, ["category_name"])
    return existing.select("category_key", "category_name").unionByName(
        keyed.select("category_key", "category_name"))


def _version_starts(f: DataFrame) -> Column:
    w = Window.partitionBy("sku").orderBy("collection_date")
    prev_title = F.lag("title").over(w)
    prev_category = F.lag("category").over(w)
    first = F.row_number().over(w) == 1
    return first | ~prev_title.eqNullSafe(F.col("title")) | ~prev_category.eqNullSafe(F.col("category"))


def product_history(f: DataFrame) -> DataFrame:
    """Type-2 versions of each product from its daily rows.

    A version starts at a product's first row and wherever (title, category)
    differs from the previous row's; it takes that row's rating and URL and
    lasts until the next version starts (``valid_to`` exclusive, NULL for
    the current one).  Partitions are one product's days, so they stay small.
    """
    starts = (f.withColumn("_start", _version_starts(f)).filter("_start")
              .select("sku", "title", F.col("category").alias("category_name"), "rating",
                      "source_url", F.col("collection_date").alias("valid_from")))
    nxt = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("valid_from"))
    return (starts.withColumn("valid_to", nxt)
            .withColumn("is_current", F.when(F.col("valid_to").isNull(), 1).otherwise(0))
            .select(*PRODUCT_HISTORY_COLUMNS))


def numbered_versions(f: DataFrame) -> DataFrame:
    """Daily rows with ``version``: which of its product's type-2 versions is in force, counted from 1."""
    so_far = Window.partitionBy("sku").orderBy("collection_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (f.withColumn("_start", _version_starts(f))
            .withColumn("version", F.count_if("_start").over(so_far)).drop("_start"))


def assign_product_keys(history: DataFrame, start_after: int = 0) -> DataFrame:
    return with_sequential_keys(history, "product_key", start_after, ["sku", "valid_from"])


def version_in_force(rows: DataFrame, versions: DataFrame, date_col: str = "collection_date",
                     carry: tuple[str, ...] = ("valid_from",)) -> DataFrame:
    """As-of lookup: for each row, the product version with valid_from <= date < valid_to.

    Rows and versions are interleaved per sku by date and the latest started
    version is carried forward with ``last(..., ignorenulls)``: a linear scan
    of each product's timeline instead of a range join that would pair every
    row with every version.  A row before a product's first version, or past
    the carried version's ``valid_to``, gets NULLs.  Adds ``version_<c>`` for
    each carried column.
    """
    carry = tuple(dict.fromkeys(("valid_from", "valid_to") + tuple(carry)))
    version = F.struct(*[F.col(c) for c in carry])
    row = F.struct(*[F.col(c) for c in rows.columns])
    left = rows.select("sku", F.col(date_col).alias("_at"), F.lit(1).alias("_kind"),
                       F.lit(None).cast(versions.select(version.alias("v")).schema["v"].dataType).alias("_v"),
                       row.alias("_row"))
    right = versions.select("sku", F.col("valid_from").alias("_at"), F.lit(0).alias("_kind"),
                            version.alias("_v"),
                            F.lit(None).cast(left.schema["_row"].dataType).alias("_row"))
    w = (Window.partitionBy("sku").orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (left.unionByName(right)
               .withColumn("_cur", F.last("_v", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 1))
    in_force = F.col("_cur.valid_to").isNull() | (F.col("_at") < F.col("_cur.valid_to"))
    return carried.select(
        "_row.*", *[F.when(in_force, F.col(f"_cur.{c}")).alias(f"version_{c}") for c in carry])
