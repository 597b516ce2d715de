"""Incremental, idempotent loads of one run date into the warehouse.

``load_day`` merges a batch of observations dated D into the stored tables so
that afterwards the warehouse equals a full build over every observation
loaded so far, whatever order dates (or repeated batches) arrive in:

* the day's fact rows merge by ``ingest_seq``: a later delivery replaces a
  row, an earlier one changes nothing, and SKUs absent from the batch keep
  their rows;
* the type-2 history of every SKU whose row for D changed is rebuilt from
  the version in force just before D (standing in for all earlier days),
  its stored days from D on (with the title, category, rating and URL each
  day's own row had) and the new row, so late rows re-split history; versions that
  come out unchanged keep their surrogate keys;
* fact dates on or after D whose product keys changed are rewritten along
  with D, and of the product dimension only the buckets with a changed
  version.  A load reads only the partitions from its earliest date on.

``retract_dates`` takes dates out again in the same way.

Everything is staged and checked before all tables are published in one step;
after a stop the previous version is still complete, and a retry starts from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.keys import with_sequential_keys
from shelfwatch.operators import dimensions, observations
from shelfwatch.plans.warehouse import DAY_COLUMNS, FACT_COLUMNS, refuse_violations
from shelfwatch.sources.warehouse import FACT, PRODUCTS, Warehouse, dated, product_bucket


def merged_days(fact: DataFrame, product_days: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored days merged with a batch's valid rows: of each product's day the row delivered last.

    A stored row's prices come from the fact, and its title, category, rating and
    URL from ``product_days``.  Adds ``stored_seq``, the ``ingest_seq`` of the
    stored row.  All three inputs are shuffled once, together.
    """
    key, texts = ["sku", "collection_date"], ["title", "category", "rating", "source_url"]
    valid = batch.filter(observations.is_valid() & F.col("collection_date").isNotNull())
    prices = [c for c in DAY_COLUMNS if c not in texts]
    parts = [valid.select(*DAY_COLUMNS, F.lit("batch").alias("_from")), fact.select(*prices, F.lit("fact").alias("_from")),
             product_days.select(*key, *texts, F.lit("texts").alias("_from"))]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    is_fact, is_text = F.col("_from") == "fact", F.col("_from") == "texts"
    merged = observations.sent_to_products(rows).groupBy(*key).agg(
        F.max_by(F.struct("_from", *[c for c in DAY_COLUMNS if c not in key]), "ingest_seq").alias("_last"),
        F.max_by(F.struct(*texts), F.when(is_text, 1)).alias("_stored"),
        F.max(F.when(is_fact, F.col("ingest_seq"))).alias("stored_seq"),
        F.count_if(~is_text).alias("_rows"))
    text = {c: F.when(F.col("_last._from") == "fact", F.col(f"_stored.{c}")).otherwise(F.col(f"_last.{c}")) for c in texts}
    return merged.where("_rows > 0").select(
        *key, *[text.get(c, F.col(f"_last.{c}")).alias(c) for c in DAY_COLUMNS if c not in key], "stored_seq")


def merged_quarantine(stored: DataFrame, refused: DataFrame) -> DataFrame:
    """Refused rows of earlier batches and of this one.

    Equal rows are numbered in either part and kept as often as the part with
    more of them has them, so a replayed batch adds nothing.
    """
    columns = stored.columns
    copy = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0)))
    numbered = [part.select(*columns).withColumn("_copy", copy) for part in (stored, refused)]
    return numbered[0].unionByName(numbered[1]).dropDuplicates().drop("_copy")


def rebuild_products(warehouse: Warehouse, changed: DataFrame, first_date: dt.date, days: DataFrame,
                     categories: DataFrame) -> tuple[DataFrame, list[str]]:
    """Stage the product dimension after the rows of ``changed`` SKUs from ``first_date`` on became ``days``.

    Every earlier day is summed up by one seed row: the version in force just
    before the first date.  Versions that start with the seed or later are
    built again, earlier ones stay.  Returns the whole new dimension and the
    bucket folders that the staged load replaces: those with a version that
    differs, so none if nothing does.
    """
    dim_product, d0 = warehouse.read(PRODUCTS), F.lit(first_date)
    cols = dim_product.columns
    seed_versions = warehouse.stage_rows(
        dim_product.join(changed, "sku", "left_semi")
        .filter((F.col("valid_from") < d0) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d0))))
    seeds = seed_versions.select(
        "sku", F.col("valid_from").alias("collection_date"), "title",
        F.col("category_name").alias("category"), "rating", "source_url")
    # Written once, as its few rows are used several times and come from many days.
    rebuilt = warehouse.stage_rows(dimensions.product_history(days.select(*seeds.columns).unionByName(seeds)))
    cutoff = changed.join(seed_versions.select("sku", F.col("valid_from").alias("_cut")), "sku", "left")
    scoped = dim_product.join(cutoff.withColumn("_in", F.lit(True)), "sku", "left")
    is_replaced = F.col("_in").isNotNull() & (F.col("_cut").isNull() | (F.col("valid_from") >= F.col("_cut")))
    replaced = scoped.filter(is_replaced).select(*cols)
    kept = rebuilt.join(replaced.select("sku", "valid_from", "title", "category_name", "product_key"),
                        ["sku", "valid_from", "title", "category_name"], "left")
    max_key = dim_product.agg(F.max("product_key")).first()[0] or 0
    fresh = with_sequential_keys(kept.filter(F.col("product_key").isNull()).drop("product_key"),
                                 "product_key", max_key, ["sku", "valid_from"])
    versions = (kept.filter(F.col("product_key").isNotNull()).unionByName(fresh)
                .join(categories, "category_name", "left").select(*cols))
    differs = versions.exceptAll(replaced).unionByName(replaced.exceptAll(versions))
    bucket = product_bucket(F.col("sku"))
    touched = [row[0] for row in differs.select(bucket).distinct().collect()]
    if not touched:
        return dim_product, []
    staged = warehouse.stage(PRODUCTS, scoped.filter(~F.coalesce(is_replaced, F.lit(False))).select(*cols)
                             .unionByName(versions).filter(bucket.isin(touched)))
    folders = [f"bucket={number}" for number in touched]
    return staged.unionByName(warehouse.read(PRODUCTS, without=folders)), folders


def moved_facts(warehouse: Warehouse, rows: DataFrame, products: DataFrame) -> DataFrame:
    """Those of the fact rows whose product version has another key now, with that key."""
    versions = products.select("sku", "valid_from", "valid_to", "product_key")
    return warehouse.stage_rows(
        dimensions.version_in_force(rows.withColumnRenamed("product_key", "_old_key"), versions, carry=("product_key",))
        .filter(~F.col("version_product_key").eqNullSafe(F.col("_old_key")))
        .withColumn("product_key", F.col("version_product_key")).select(*FACT_COLUMNS))


def rest_of_dates(fact: DataFrame, moved: DataFrame) -> DataFrame:
    """The fact's other rows on the dates of ``moved``, which are rewritten with them."""
    return (fact.join(moved.select("collection_date").distinct(), "collection_date", "left_semi")
            .join(moved.select("sku", "collection_date"), ["sku", "collection_date"], "left_anti").select(*FACT_COLUMNS))


def load_batch(warehouse: Warehouse, batch: DataFrame, run_dates: list[dt.date] | None = None,
               base_categories: DataFrame | None = None,
               loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load a batch of observations that may span several collection dates.

    ``run_dates`` (default: the batch's dates) also get their calendar rows
    when the batch has no rows for them.  Returns one row per loaded date:
    (run_date, rows_in, rows_rejected, rows_loaded, fact_rows).
    """
    spark = warehouse.spark
    per_date = (batch.groupBy("collection_date")
                .agg(F.count(F.lit(1)).alias("rows_in"),
                     F.count_if(~observations.is_valid()).alias("rows_rejected"))
                .collect())
    stats = {r["collection_date"]: (int(r["rows_in"]), int(r["rows_rejected"])) for r in per_date}
    dates = sorted(set(stats) | set(run_dates or []))
    if not dates:
        return spark.createDataFrame([], LOAD_RESULT_SCHEMA)
    in_batch = F.col("collection_date").isin([F.lit(x) for x in dates])

    fact = warehouse.read(FACT)
    dim_category = warehouse.read("dim_category")
    if base_categories is not None:
        dim_category = dim_category.unionByName(
            base_categories.join(dim_category.select("category_name"), "category_name", "left_anti"))
    dim_date = warehouse.read("dim_date")
    product_days = warehouse.read("product_days")

    # 1. The batch dates' rows: stored rows merged with the batch by ingest_seq.
    days = warehouse.stage_rows(merged_days(fact.filter(in_batch), product_days.filter(in_batch), batch))
    changed = warehouse.stage_rows(
        days.filter(~F.col("stored_seq").eqNullSafe(F.col("ingest_seq"))).select("sku").distinct())

    # 2. Dimensions.
    new_categories = warehouse.stage("dim_category", dimensions.dim_category_upsert(dim_category, days))
    calendar = spark.createDataFrame([(x,) for x in dates], "collection_date date")
    new_dates = warehouse.stage("dim_date", dimensions.merge_dim_date(dim_date, calendar))

    # History of the changed SKUs from the batch's first date on: the stored
    # days of other dates (partitions pruned) and the batch's.
    recent = fact.filter((F.col("collection_date") >= F.lit(dates[0])) & ~in_batch).join(changed, "sku", "left_semi")
    other_days = product_days.filter((F.col("collection_date") >= F.lit(dates[0])) & ~in_batch)
    history_days = other_days.unionByName(days.select(*product_days.columns)).join(changed, "sku", "left_semi")
    new_products, buckets = rebuild_products(warehouse, changed, dates[0], history_days, new_categories)

    # 3. Fact rows: all batch dates, plus other dates of changed SKUs whose key moved.
    stamp = F.lit(loaded_at) if loaded_at is not None else F.current_timestamp()
    current = new_products.select("sku", "valid_from", "valid_to", "product_key")
    # Stored days before the first date keep their versions' keys, so only later rows can move.
    moved = moved_facts(warehouse, recent, new_products)
    day_keyed = dimensions.version_in_force(days.drop("title", "rating", "source_url", "stored_seq"), current, carry=("product_key",))
    day_keyed = day_keyed.join(new_categories.withColumnRenamed("category_name", "category"), "category", "left")
    day_fact = day_keyed.select("sku", "collection_date",
                                F.col("version_product_key").alias("product_key"), "category_key",
                                "list_price", "current_price", "currency", "available_count",
                                stamp.alias("loaded_at"), "ingest_seq")
    new_fact = warehouse.stage(FACT, day_fact.unionByName(moved).unionByName(rest_of_dates(fact, moved)),
                               partition_by=["collection_date"])

    # 4. Check, then publish all tables at once.
    refuse_violations(f"to load {dates}", batch, new_fact, new_products, new_categories, new_dates)
    warehouse.stage("product_days", days, ["collection_date"])
    warehouse.stage("quarantine", merged_quarantine(
        warehouse.read("quarantine").filter(in_batch), observations.quarantine(batch)), ["collection_date"])
    warehouse.publish("quarantine", "product_days", "dim_category", "dim_date", FACT,
                      *([PRODUCTS] if buckets else []), drop={PRODUCTS: buckets} if buckets else None)
    warehouse.drop_staging()
    fact_counts = {r["collection_date"]: int(r["n"]) for r in
                   warehouse.read(FACT).filter(in_batch).groupBy("collection_date")
                   .agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for x in dates:
        n_in, n_rej = stats.get(x, (0, 0))
        rows.append((x, n_in, n_rej, n_in - n_rej, fact_counts.get(x, 0)))
    return spark.createDataFrame(rows, LOAD_RESULT_SCHEMA)


def load_day(warehouse: Warehouse, observations_df: DataFrame, run_date: dt.date,
             base_categories: DataFrame | None = None,
             loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the observations dated ``run_date`` (other dates are ignored): one result row."""
    day = observations_df.filter(F.col("collection_date") == F.lit(run_date).cast("date"))
    return load_batch(warehouse, day, [run_date], base_categories, loaded_at)


def retract_dates(warehouse: Warehouse, dates: list[dt.date]) -> None:
    """Take collection dates out of the warehouse, as if they had never been loaded.

    Their facts, calendar rows and refused rows go.  Products seen on them get
    the history that their other days give, so a version known from these dates
    alone disappears, and equal ones around it become one.  Categories and the
    run log stay.  All tables change in one step; loading a date again restores
    it, and retracting it twice changes nothing.
    """
    calendar = warehouse.read("dim_date")
    going = sorted(row[0] for row in calendar.filter(F.col("date_key").isin([F.lit(x) for x in dates])).select("date_key").collect()) if dates else []
    if not going:
        return
    fact, categories = warehouse.read(FACT), warehouse.read("dim_category")
    gone = F.col("collection_date").isin([F.lit(x) for x in going])
    changed = warehouse.stage_rows(fact.filter(gone).select("sku").distinct())
    since = F.col("collection_date") >= F.lit(going[0])
    recent = fact.filter(since & ~gone).join(changed, "sku", "left_semi")
    days = warehouse.read("product_days").filter(since & ~gone).join(changed, "sku", "left_semi")
    products, buckets = rebuild_products(warehouse, changed, going[0], days, categories)
    moved = moved_facts(warehouse, recent, products)
    new_fact = warehouse.stage(FACT, moved.unionByName(rest_of_dates(fact.filter(~gone), moved)), ["collection_date"])
    new_dates = warehouse.stage("dim_date", calendar.filter(~F.col("date_key").isin([F.lit(x) for x in going])))
    refuse_violations(f"to retract {going}", None, new_fact, products, categories, new_dates)
    folders = [dated(day) for day in going]
    warehouse.publish("dim_date", FACT, *([PRODUCTS] if buckets else []),
                      drop={FACT: folders, "product_days": folders, "quarantine": folders} | ({PRODUCTS: buckets} if buckets else {}))
    warehouse.drop_staging()


LOAD_RESULT_SCHEMA = ("run_date date, rows_in bigint, rows_rejected bigint, rows_loaded bigint, "
                      "fact_rows bigint")
