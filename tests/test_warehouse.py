"""Warehouse build, dimensions and key lookup agree with their SQL statements."""

import pytest

from shelfwatch import jobs, sql_checks
from helpers import assert_same_rows, duck

CASES = [
    ("dim_date", jobs.dim_date, ["date_key"]),
    ("product_history", jobs.product_history, ["sku", "valid_from"]),
    ("fact_key_lookup", jobs.fact_key_lookup, ["sku", "collection_date"]),
    ("warehouse_build", jobs.warehouse_build, ["sku", "collection_date"]),
]


def test_category_keys_keep_existing_and_extend(spark, odd_dir):
    from shelfwatch.sources import tables
    existing = {r["category_name"]: r["category_key"]
                for r in tables.dim_category(spark, odd_dir).collect()}
    out = jobs.dim_category_upsert(spark, odd_dir).toPandas()
    assert out["category_name"].is_unique and out["category_key"].is_unique
    for name, key in existing.items():
        assert out.set_index("category_name").loc[name, "category_key"] == key
    new = out[~out["category_name"].isin(existing)]
    assert (new["category_key"] > max(existing.values())).all()
    names = set(duck(odd_dir, "select distinct category from price_observations "
                              "where category is not null")["category"])
    assert names <= set(out["category_name"])


def test_constraints_and_table_counts(spark, odd_dir):
    rules = jobs.constraint_violations(spark, odd_dir).toPandas().set_index("rule")["violations"]
    assert len(rules) == 7
    assert (rules.drop("null_required") == 0).all()
    expected_null = duck(odd_dir, "select count(*) n from price_observations where sku is null or "
                                  "title is null or category is null or list_price is null or "
                                  "current_price is null")["n"][0]
    assert rules["null_required"] == expected_null
    counts = jobs.warehouse_tables(spark, odd_dir).toPandas().set_index("table_name")["row_count"]
    f_rows = len(duck(odd_dir, sql_checks.statement("latest_observations")))
    assert counts["fact_price_daily"] == f_rows
    assert counts["dim_product"] == len(duck(odd_dir, sql_checks.statement("product_history")))
    assert counts["run_log"] == len(duck(odd_dir, "select * from run_log"))


def test_empty_warehouse_scans_as_typed_empty_tables(spark, scratch):
    from shelfwatch import schemas
    from shelfwatch.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    for name, schema in schemas.WAREHOUSE_TABLES.items():
        df = wh.read(name)
        assert df.count() == 0
        assert [f.name for f in df.schema.fields] == [f.name for f in schema.fields]


def test_a_product_s_days_are_shuffled_once(spark, odd_dir):
    from shelfwatch.operators import dimensions, observations
    from shelfwatch.plans.warehouse import DAY_COLUMNS
    from shelfwatch.sources import tables
    f = dimensions.numbered_versions(observations.gathered_by_product(tables.observations(spark, odd_dir), DAY_COLUMNS))
    for step in (f, dimensions.product_history(f), f.groupBy("sku", "collection_date").count()):
        plan = step._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    latest = jobs.latest_observations(spark, odd_dir, DAY_COLUMNS).toPandas()
    assert_same_rows(f.toPandas(), latest, ["sku", "collection_date"])


def test_stored_tables_are_packed_tightly(spark, scratch):
    from pathlib import Path

    import pyarrow.parquet as pq

    from shelfwatch.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    rows = spark.createDataFrame([(1, "Fiction")], "category_key bigint, category_name string")
    wh.replace("dim_category", rows)
    wh.stage_rows(rows)
    files = list(Path(scratch).rglob("*.parquet"))
    assert len(files) >= 2
    assert {pq.ParquetFile(f).metadata.row_group(0).column(1).compression for f in files if pq.ParquetFile(f).metadata.num_rows} == {"ZSTD"}


def test_a_product_s_week_is_stored_by_one_task(spark, scratch):
    from pyspark.sql import functions as F

    from shelfwatch.sources.warehouse import Warehouse
    wh = Warehouse(spark, scratch)
    rows = spark.range(2000).selectExpr(
        "concat('sku-', id % 100) sku", "date_add(date'2026-03-02', int(id / 100)) collection_date",
        "'Title' title", "'Fiction' category", "1 rating", "'https://shop.example.test/' source_url")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = wh.stage("product_days", rows, ["collection_date"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = stored.withColumn("task", task).groupBy("sku", F.trunc("collection_date", "week").alias("week")).agg(
        F.count_distinct("task").alias("tasks"), F.count("*").alias("days"))
    assert {row["tasks"] for row in tasks.collect()} == {1}
    assert stored.select(task).distinct().count() > 3 and tasks.agg(F.sum("days")).first()[0] == 2000
