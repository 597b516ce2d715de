"""Retracting dates, merging categories and cleaning up leave the warehouse that a build would give."""

import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.functions.names import folded_name
from shelfwatch.operators import dimensions
from shelfwatch.plans.categories import merge_category_variants
from shelfwatch.plans.load import load_day, retract_dates
from shelfwatch.plans.warehouse import build_warehouse
from shelfwatch.sources.warehouse import FACT, PRODUCTS, Warehouse
from test_load import COLS, D, ROWS, obs, random_rows, snapshot


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([(7, "Fiction"), (9, "Poetry")], "category_key bigint, category_name string")


def built(spark, path, rows, categories):
    warehouse = Warehouse(spark, str(path))
    build_warehouse(spark.createDataFrame(rows, COLS), categories, warehouse)
    return warehouse


@pytest.mark.parametrize("rows,gone", [(ROWS, [1, 2]), (random_rows(21)[1], [0, 3])])
def test_retracted_dates_were_never_loaded(spark, tmp_path, categories, rows, gone):
    warehouse = built(spark, tmp_path / "all", rows, categories)
    before = snapshot(warehouse)
    retract_dates(warehouse, [D[k] for k in gone])
    rest = built(spark, tmp_path / "rest", [r for r in rows if r[1] not in {D[k] for k in gone}], categories)
    assert snapshot(warehouse) == snapshot(rest)
    version = warehouse.version()
    retract_dates(warehouse, [D[k] for k in gone])
    assert warehouse.version() == version
    for k in gone:
        load_day(warehouse, spark.createDataFrame(rows, COLS), D[k])
    assert snapshot(warehouse) == before


def test_a_change_builds_history_once(spark, tmp_path, categories, monkeypatch):
    warehouse = built(spark, tmp_path / "once", ROWS, categories)
    history, built_rows, expected = dimensions.product_history, spark.sparkContext.accumulator(0), []

    @F.udf("boolean")
    def counted(_):
        built_rows.add(1)
        return True

    def watched(days):
        versions = history(days)
        expected.append(versions.count())
        return versions.filter(counted.asNondeterministic()("sku"))

    monkeypatch.setattr(dimensions, "product_history", watched)
    retract_dates(warehouse, [D[1]])
    assert [built_rows.value] == expected and expected[0] > 0


def test_folded_names():
    assert folded_name(" Café \t NOIR　") == folded_name("café noir") == "café noir"
    assert folded_name("Science-Fiction") != folded_name("Science Fiction")


def test_merged_categories_equal_a_build_with_one_spelling(spark, tmp_path, categories):
    spelled = {"Fiction": ["Fiction", "FICTION", "Fiction "], "Poetry": ["Poetry", "poetry"]}
    rows = [r[:3] + (spelled[r[3]][k % len(spelled[r[3]])] if k % 2 else r[3],) + r[4:] for k, r in enumerate(random_rows(22)[1])]
    warehouse = built(spark, tmp_path / "spelled", rows, categories)
    facts = warehouse.read(FACT).join(warehouse.read("dim_category"), "category_key").groupBy("category_name").count().collect()
    used = {r["category_name"]: r["count"] for r in facts}
    kept = {name: min(each, key=lambda n: (-used.get(n, 0), n)) for name, each in spelled.items()}
    names = {other: kept[name] for name, each in spelled.items() for other in each}
    same = built(spark, tmp_path / "same", [r[:3] + (names[r[3]],) + r[4:] for r in rows], categories)

    merged = {r["category_name"]: r for r in merge_category_variants(warehouse).collect()}
    assert snapshot(warehouse)[:2] == snapshot(same)[:2]
    assert set(merged) == set(kept.values()) == {r["category_name"] for r in warehouse.read("dim_category").collect()}
    for name, each in spelled.items():
        row = merged[kept[name]]
        assert row["variants"] == sorted(n for n in each if n in used or n in ("Fiction", "Poetry"))
        assert row["fact_rows"] == sum(used.get(n, 0) for n in each)
    assert sum(r["product_versions"] for r in merged.values()) == same.read(PRODUCTS).count()
    again = merge_category_variants(warehouse).collect()
    assert [len(r["variants"]) for r in again] == [1] * len(kept)
    # A later load builds on the merged names.
    load_day(warehouse, spark.createDataFrame([obs("P", 4, "T1", kept["Fiction"], 5.0, 999)], COLS), D[4])
    assert {r["category_name"] for r in warehouse.read(PRODUCTS).select("category_name").distinct().collect()} <= set(kept.values())


def stored(path):
    return sum(os.path.getsize(os.path.join(top, name)) for top, _, names in os.walk(path) for name in names)


def test_storage_stays_bounded_and_readers_undisturbed(spark, tmp_path, categories):
    warehouse = built(spark, tmp_path / "wh", ROWS, categories)
    table, sizes, content = spark.createDataFrame(ROWS, COLS), [], snapshot(warehouse)
    for _ in range(3):
        reader = {name: warehouse.read(name) for name in (FACT, PRODUCTS, "dim_date")}
        counts = {name: rows.count() for name, rows in reader.items()}
        load_day(warehouse, table, D[2])
        freed = warehouse.clean_up()
        assert warehouse.clean_up() == {}
        assert {name: rows.count() for name, rows in reader.items()} == counts
        sizes.append((sum(freed.values()) > 0, round(stored(tmp_path / "wh") / 2000)))
    assert snapshot(warehouse) == content
    assert sizes[1:] == [(True, sizes[1][1])] * 2
    # What another process wrote is not touched.
    other = tmp_path / "wh" / FACT / "load=vother"
    other.mkdir()
    warehouse.clean_up()
    assert other.exists()


def test_one_changed_product_rewrites_one_bucket(spark, tmp_path, categories):
    rows = [obs(f"s{k}", day, "Same", "Fiction", 9.0, 100 * day + k) for day in (0, 1) for k in range(60)]
    warehouse = built(spark, tmp_path / "wh", rows, categories)
    before = warehouse.version()[PRODUCTS]
    load_day(warehouse, spark.createDataFrame([obs("s7", 2, "New", "Fiction", 9.0, 999)], COLS), D[2])
    after = warehouse.version()[PRODUCTS]
    assert len(before) > 8 and set(after) == set(before)
    assert sum(after[part] != before[part] for part in before) == 1
    assert warehouse.read(PRODUCTS).count() == 61
    assert warehouse.read(PRODUCTS).where(F.col("sku") == "s7").count() == 2
