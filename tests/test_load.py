"""Incremental loads converge to the full build, whatever the order of dates."""

import datetime as dt

import pytest

from shelfwatch.operators.dimensions import PRODUCT_HISTORY_COLUMNS
from shelfwatch.plans.load import load_batch, load_day
from shelfwatch.plans.warehouse import build_warehouse, fact_with_natural_keys
from shelfwatch.sources.warehouse import Warehouse

D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(5)]
COLS = ("sku string, collection_date date, title string, category string, list_price double, "
        "current_price double, currency string, available_count int, rating int, source_url string, "
        "price_excl_tax double, price_incl_tax double, tax double, availability_text string, "
        "num_reviews int, ingest_seq bigint")


def obs(sku, day, title, category, price, seq, rating=3, url=""):
    return (sku, D[day], title, category, 10.0, price, "GBP", 5, rating, f"https://e.test/{sku}{url}",
            10.0, 10.0, 0.0, "In stock (5 available)", 0, seq)


ROWS = [
    # A: title A -> B -> A (three versions); a same-day correction with a higher ingest_seq.
    obs("A", 0, "Alpha", "Fiction", 9.0, 1), obs("A", 1, "Beta", "Fiction", 9.5, 2),
    obs("A", 2, "Alpha", "Fiction", 9.0, 3), obs("A", 2, "Alpha", "Fiction", 8.5, 30),
    obs("A", 3, "Alpha", "Fiction", 8.5, 4),
    # B: category changes on day 3, a rating-only change on day 1 opens no version.
    obs("B", 0, "Bee", "Fiction", 20.0, 5), obs("B", 1, "Bee", "Fiction", 20.0, 6, rating=5),
    obs("B", 3, "Bee", "Poetry", 21.0, 7), obs("B", 4, "Bee", "Poetry", 21.0, 8),
    # C: starts late; exact repeat; a row with a NULL title is refused.
    obs("C", 2, "Sea", "Poetry", 5.0, 9), obs("C", 2, "Sea", "Poetry", 5.0, 9),
    obs("C", 4, None, "Poetry", 6.0, 10),
    # A late row for B on day 2 with another title (it re-splits B's history).
    obs("B", 2, "Bee (2nd ed.)", "Fiction", 19.0, 11),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, COLS)


@pytest.fixture(scope="module")
def categories(spark):
    return spark.createDataFrame([(7, "Fiction")], "category_key bigint, category_name string")


def snapshot(wh):
    products = sorted(tuple(r) for r in wh.read("dim_product").select(*PRODUCT_HISTORY_COLUMNS).collect())
    facts = sorted(tuple(r) for r in fact_with_natural_keys(wh).collect())
    cats = sorted(tuple(r) for r in wh.read("dim_category").collect())
    dates = sorted(r["date_key"] for r in wh.read("dim_date").collect())
    return products, facts, cats, dates


def test_out_of_order_loads_equal_full_build(spark, raw, categories, tmp_path):
    full = Warehouse(spark, str(tmp_path / "full"))
    build_warehouse(raw, categories, full)
    expected = snapshot(full)
    assert len(expected[0]) == 3 + 3 + 1  # A: 3 versions, B: 3, C: 1

    inc = Warehouse(spark, str(tmp_path / "inc"))
    for i in [3, 0, 4, 1, 2, 2]:
        result = load_day(inc, raw, D[i], base_categories=categories).collect()[0]
        assert result["run_date"] == D[i]
        assert result["rows_loaded"] == result["rows_in"] - result["rows_rejected"]
    got = snapshot(inc)
    assert got[0] == expected[0]
    assert got[1] == expected[1]
    assert [c[1] for c in got[2]] == [c[1] for c in expected[2]]
    assert dict((n, k) for k, n in got[2])["Fiction"] == 7
    assert got[3] == expected[3]
    keys = inc.read("dim_product").select("product_key").collect()
    assert len({r[0] for r in keys}) == len(keys)


def test_batches_spanning_dates_and_replays(spark, raw, categories, tmp_path):
    full = Warehouse(spark, str(tmp_path / "full"))
    build_warehouse(raw, categories, full)
    inc = Warehouse(spark, str(tmp_path / "inc"))
    first, second = raw.filter("ingest_seq % 2 = 0"), raw.filter("ingest_seq % 2 = 1")
    load_batch(inc, second, base_categories=categories)
    result = {r["run_date"]: r for r in load_batch(inc, first, base_categories=categories).collect()}
    assert result[D[4]]["rows_rejected"] == 1
    load_batch(inc, second, base_categories=categories)
    assert snapshot(inc)[:2] == snapshot(full)[:2]


def test_empty_day_still_gets_a_calendar_row(spark, raw, categories, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    empty_day = dt.date(2026, 3, 20)
    row = load_day(wh, raw, empty_day, base_categories=categories).collect()[0]
    assert (row["rows_in"], row["fact_rows"]) == (0, 0)
    assert [r["date_key"] for r in wh.read("dim_date").collect()] == [empty_day]


def test_views_follow_loads(spark, raw, categories, tmp_path):
    from shelfwatch.plans.views import register_views
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_day(wh, raw, D[0], base_categories=categories)
    register_views(spark, wh)
    before = spark.sql("select count(*) from v_sku_daily_metrics").first()[0]
    load_day(wh, raw, D[1], base_categories=categories)
    after = spark.sql("select count(*) from v_sku_daily_metrics").first()[0]
    assert (before, after) == (2, 4)


def random_rows(seed):
    import random

    rng = random.Random(seed)
    rows, seq = [], 0
    for sku in "PQRS":
        for day in sorted(rng.sample(range(5), rng.randint(2, 5))):
            for _ in range(rng.randint(1, 2)):
                seq += 1
                rows.append(obs(sku, day, rng.choice(["T1", "T2"]), rng.choice(["Fiction", "Poetry"]),
                                rng.choice([5.0, 6.0, 7.5]), seq, rng.randrange(6), rng.choice("ab")))
    rng.shuffle(rows)
    return rng, rows


@pytest.mark.parametrize("seed", [11, 12])
def test_random_batches_equal_full_build(spark, categories, tmp_path, seed):
    rng, rows = random_rows(seed)
    raw = spark.createDataFrame(rows, COLS)
    full = Warehouse(spark, str(tmp_path / "full"))
    build_warehouse(raw, categories, full)
    inc = Warehouse(spark, str(tmp_path / "inc"))
    cut = sorted(rng.sample(range(1, len(rows)), 2))
    for part in (rows[cut[1]:], rows[:cut[0]], rows[cut[0]:cut[1]]):
        load_batch(inc, spark.createDataFrame(part, COLS), base_categories=categories)
    assert snapshot(inc)[:2] == snapshot(full)[:2]


def test_stop_before_publishing_changes_nothing(spark, categories, tmp_path, monkeypatch):
    _, rows = random_rows(13)
    parts = [spark.createDataFrame(rows[k::2], COLS) for k in range(2)]
    full, inc = (Warehouse(spark, str(tmp_path / name)) for name in ("full", "inc"))
    build_warehouse(spark.createDataFrame(rows, COLS), categories, full)
    load_batch(inc, parts[0], base_categories=categories)
    before = snapshot(inc)
    stage, calls = Warehouse.stage, []

    def stopping(self, table, *args, **kwargs):
        calls.append(table)
        if table == stop_at:
            raise RuntimeError("stopped")
        return stage(self, table, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "stage", stopping)
    for stop_at in ("dim_date", "fact_price_daily", "quarantine"):
        with pytest.raises(RuntimeError):
            load_batch(inc, parts[1], base_categories=categories)
        assert snapshot(Warehouse(spark, inc.root)) == before
    monkeypatch.undo()
    # A version file whose writer was stopped half-way is not in force.
    (tmp_path / "inc" / "_versions" / "000000000099.json").write_text("{\"dim_pro")
    assert snapshot(inc) == before
    load_batch(inc, parts[1], base_categories=categories)
    assert snapshot(inc)[:2] == snapshot(full)[:2]


def test_quarantine_keeps_refused_rows_of_all_batches(spark, categories, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batches = [spark.createDataFrame([obs("A", 0, None, "Fiction", 9.0, 1)] * 2, COLS),
               spark.createDataFrame([obs("B", 0, "Bee", None, 9.0, 2), obs("B", 1, "Bee", None, 9.0, 3)], COLS)]
    for batch in (*batches, batches[0]):
        load_batch(wh, batch, base_categories=categories)
    assert sorted((r.sku, r.collection_date) for r in wh.read("quarantine").collect()) == [("A", D[0])] * 2 + [("B", D[0]), ("B", D[1])]


def test_views_follow_loads_through_another_object(spark, raw, categories, tmp_path):
    from shelfwatch.plans.views import register_views

    rows = [obs(sku, day, sku, "Fiction", 9.0 if sku != "Z" else 20.0, 10 * day + i) for day in (0, 1) for i, sku in enumerate("XYZ")]
    table = spark.createDataFrame(rows, COLS)
    load_day(Warehouse(spark, str(tmp_path / "wh")), table, D[0], base_categories=categories)
    register_views(spark, Warehouse(spark, str(tmp_path / "wh")))
    load_day(Warehouse(spark, str(tmp_path / "wh")), table, D[1], base_categories=categories)
    assert spark.sql("select count(*) from v_sku_daily_metrics").first()[0] == 6
    assert [r.collection_date for r in spark.sql("select * from v_repricing_shortlist").collect()] == [D[1]]


def test_stored_days_and_a_batch_are_shuffled_once(spark, raw, categories, tmp_path):
    from shelfwatch.plans.load import merged_days
    wh = Warehouse(spark, str(tmp_path / "wh"))
    load_batch(wh, raw.where("ingest_seq < 30"), base_categories=categories)
    batch = spark.createDataFrame([obs("A", 2, "Alpha", "Fiction", 8.5, 30), obs("B", 0, "Old", "Fiction", 1.0, 0), obs("D", 1, "New", "Art", 2.0, 40)], COLS)
    merged = merged_days(wh.read("fact_price_daily"), wh.read("product_days"), batch)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    rows = {(r["sku"], r["collection_date"]): (r["title"], r["current_price"], r["ingest_seq"], r["stored_seq"]) for r in merged.collect()}
    assert len(rows) == 11
    assert rows["A", D[2]] == ("Alpha", 8.5, 30, 3)
    assert rows["B", D[0]] == ("Bee", 20.0, 5, 5)
    assert rows["B", D[2]] == ("Bee (2nd ed.)", 19.0, 11, 11)
    assert rows["D", D[1]] == ("New", 2.0, 40, None)
