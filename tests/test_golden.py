"""Hand-computed cases: three products over five days, checks that fail, gated runs."""

import datetime as dt
import os

import pytest

from shelfwatch.operators import metrics, quality, reports, runs
from shelfwatch.plans.daily import RunFailed, daily_run
from shelfwatch.plans.views import EXPORTED_VIEWS, read_export, view_frames
from shelfwatch.plans.warehouse import build_warehouse
from shelfwatch.sources.warehouse import FACT, Warehouse

DAYS = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(5)]
PRICES = {"SKU-A": ("Fiction", [10, 12, 11, 9, 15]),
          "SKU-B": ("Fiction", [20, 20, 20, 20, 25]),
          "SKU-C": ("Nonfiction", [5, 5, 6, 7, 8])}
OBS_SCHEMA = ("sku string, collection_date date, title string, category string, "
              "list_price double, current_price double, currency string, available_count int, "
              "rating int, source_url string, price_excl_tax double, price_incl_tax double, "
              "tax double, availability_text string, num_reviews int, ingest_seq bigint")


def observation(sku, day, category, price, seq, list_price=20.0, title=None):
    return (sku, day, title or f"Book {sku}", category, list_price, float(price), "GBP", 5, 3,
            f"https://example.test/{sku}", list_price, list_price, 0.0, "In stock (5 available)",
            0, seq)


@pytest.fixture(scope="module")
def f(spark):
    rows = [observation(sku, DAYS[i], cat, p, 100 * i + n)
            for n, (sku, (cat, prices)) in enumerate(PRICES.items()) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, OBS_SCHEMA)


def on_day5(df, sku=None):
    rows = [r for r in df.collect() if r["collection_date"] == DAYS[4]]
    return {r["sku"]: r for r in rows} if sku is None else {r["sku"]: r for r in rows}[sku]


def test_moving_average_change_and_volatility(f):
    avg = metrics.price_moving_avg(f)
    assert avg.count() == 15
    a = on_day5(avg, "SKU-A")
    assert a["avg_price_7d"] == pytest.approx(11.4) and a["avg_price_30d"] == pytest.approx(11.4)
    assert a["days_in_30d_window"] == 5
    change = on_day5(metrics.price_change(f), "SKU-A")
    assert (change["prior_day_price"], change["day_over_day_change"]) == (9.0, 6.0)
    assert change["day_over_day_change_pct"] == 66.67
    assert change["prior_week_price"] is None and change["week_over_week_change_pct"] is None
    vol = metrics.price_volatility(f)
    assert on_day5(vol, "SKU-A")["price_volatility_30d"] == 2.3022
    assert on_day5(vol, "SKU-B")["price_volatility_30d"] == 2.2361
    day1 = [r for r in vol.collect() if r["collection_date"] == DAYS[0]]
    assert all(r["price_volatility_30d"] is None for r in day1)


def test_rank_median_and_discount(f):
    rank = on_day5(metrics.category_rank(f))
    assert (rank["SKU-B"]["category_price_rank"], rank["SKU-B"]["category_price_percentile"],
            rank["SKU-B"]["category_sku_count"]) == (1, 1.0, 2)
    assert (rank["SKU-A"]["category_price_rank"], rank["SKU-A"]["category_price_percentile"]) == (2, 0.0)
    assert rank["SKU-C"]["category_price_percentile"] == 0.0
    depth = on_day5(metrics.discount_depth(f))
    assert (depth["SKU-A"]["discount_depth"], depth["SKU-A"]["category_median_price"],
            depth["SKU-A"]["premium_to_category_median"]) == (0.25, 20.0, -0.25)
    assert (depth["SKU-B"]["discount_depth"], depth["SKU-B"]["premium_to_category_median"]) == (-0.25, 0.25)
    assert (depth["SKU-C"]["category_median_price"], depth["SKU-C"]["premium_to_category_median"]) == (8.0, 0.0)
    wide = metrics.sku_daily_metrics(f)
    assert wide.count() == 15 and wide.select("sku", "collection_date").distinct().count() == 15
    assert wide.columns == metrics.SKU_DAILY_METRICS_COLUMNS


def test_overview_and_shortlist(spark, f):
    dim = spark.createDataFrame([(1, "Fiction"), (33, "Nonfiction")], "category_key bigint, category_name string")
    overview = metrics.category_overview(f, dim).collect()
    assert len(overview) == 10
    last = {r["category_name"]: r for r in overview if r["collection_date"] == DAYS[4]}
    assert (last["Fiction"]["avg_price"], last["Fiction"]["price_index"],
            last["Fiction"]["sku_count"], last["Fiction"]["price_spread"]) == (20.0, 133.33, 2, 10.0)
    assert (last["Nonfiction"]["avg_price"], last["Nonfiction"]["price_index"]) == (8.0, 160.0)
    day5 = f.filter(f.collection_date == DAYS[4])
    shortlist = metrics.repricing_shortlist_for(day5).collect()
    assert [(r["sku"], r["premium_to_category_median"]) for r in shortlist] == [("SKU-B", 0.25)]


def test_median_of_ties_even_groups_and_threshold_edges(spark):
    # Group sizes 4 (ties) and 3; premiums of exactly 0.15 and 0.15004 stay off the shortlist.
    rows = [observation(f"S{i}", DAYS[0], "Even", p, i) for i, p in enumerate([10, 10, 20, 30])]
    rows += [observation(f"T{i}", DAYS[0], "Odd", p, 10 + i) for i, p in enumerate([100, 115, 115.004])]
    df = spark.createDataFrame(rows, OBS_SCHEMA)
    med = {r["category_name"]: r["category_median_price"] for r in metrics.category_median(df).collect()}
    assert med == {"Even": 15.0, "Odd": 115.0}
    ranks = {r["sku"]: r["category_price_rank"] for r in metrics.category_rank(df).collect()}
    assert (ranks["S0"], ranks["S1"], ranks["S2"], ranks["S3"]) == (3, 3, 2, 1)
    assert metrics.repricing_shortlist_for(df).filter("category_name = 'Odd'").count() == 0


def test_run_log_status_and_failures(spark):
    empty = spark.createDataFrame([], runs.schemas.RUN_LOG)
    row = reports.run_log_status(empty).collect()
    assert len(row) == 1 and row[0]["total_runs"] == 0 and row[0]["reliability_pct"] is None
    t = dt.datetime(2026, 3, 1, 6)
    log = runs.final_row(spark, 1, DAYS[0], t, t, 5, 5, ["a"] * 6, [], False).unionByName(
        runs.final_row(spark, 2, DAYS[1], t, t, 5, 5, ["a"] * 4, ["freshness", "row_count_drift"],
                       False))
    status = reports.run_log_status(log).first()
    assert (status["total_runs"], status["successful_runs"], status["reliability_pct"],
            status["latest_run_status"]) == (2, 1, 50.0, "failed")
    assert log.filter("run_id = 2").first()["failed_check_names"] == '["freshness", "row_count_drift"]'
    broken = {r["name"]: r["failed_runs"] for r in reports.run_failure_breakdown(log).collect()}
    assert broken == {"freshness": 1, "row_count_drift": 1}
    running = runs.start_row(spark, 3, DAYS[2], t)
    current = runs.current_runs(log.unionByName(running)).filter("run_id = 3").first()
    assert current["status"] == "running" and current["finished_at"] is None


def _warehouse(spark, tmp_path, rows, name="wh"):
    wh = Warehouse(spark, str(tmp_path / name))
    dim = spark.createDataFrame([], "category_key bigint, category_name string")
    build_warehouse(spark.createDataFrame(rows, OBS_SCHEMA), dim, wh)
    return wh


def _report(wh, day):
    out = quality.quality_report(wh.read(FACT), wh.read("dim_product"), wh.read("dim_category"), day)
    return {r["name"]: r for r in out.collect()}


def test_checks_fail_on_bad_prices_stale_dates_and_drift(spark, tmp_path):
    rows = [observation(f"s{i}", DAYS[d], "Fiction", 9.0, 100 * d + i)
            for d in range(4) for i in range(20)]
    rows += [observation(f"s{i}", DAYS[4], "Fiction", 9.0, 500 + i) for i in range(2)]
    rows += [observation("bad", DAYS[4], "Fiction", -5.0, 999),
             observation("big", DAYS[4], "Fiction", 999999.0, 998),
             observation("edge", DAYS[4], "Fiction", 0.01, 997, list_price=500.0)]
    wh = _warehouse(spark, tmp_path, rows)
    report = _report(wh, DAYS[4])
    assert list(report) == quality.CHECK_NAMES
    assert not report["price_within_plausible_range"]["passed"]
    assert report["price_within_plausible_range"]["observed"] == 2
    assert not report["row_count_drift"]["passed"]
    assert report["row_count_drift"]["detail"].startswith("today=5, trailing median=20")
    assert report["freshness"]["passed"]
    stale = _report(wh, DAYS[3])
    assert not stale["freshness"]["passed"] and stale["freshness"]["observed"] == -1
    assert stale["row_count_drift"]["passed"]
    assert all(report[n]["passed"] for n in ["no_nulls_in_required_columns",
                                             "no_duplicate_natural_keys", "referential_integrity"])


def test_drift_uses_upper_median_and_passes_at_thirty_percent(spark, tmp_path):
    rows = [observation(f"a{i}", DAYS[0], "F", 9.0, i) for i in range(10)]
    rows += [observation(f"b{i}", DAYS[1], "F", 9.0, 100 + i) for i in range(20)]
    rows += [observation(f"c{i}", DAYS[2], "F", 9.0, 200 + i) for i in range(14)]
    report = _report(_warehouse(spark, tmp_path, rows), DAYS[2])
    assert report["row_count_drift"]["observed"] == pytest.approx(0.3)
    assert report["row_count_drift"]["passed"]


def test_checks_fail_on_null_duplicate_and_dangling_keys(spark, tmp_path):
    wh = _warehouse(spark, tmp_path, [observation("x", DAYS[0], "F", 9.0, 1)])
    fact = wh.read(FACT)
    bad = (fact.withColumn("product_key", fact.product_key * 0 + 9999)
           .withColumn("category_key", fact.category_key * 0 + 9999)
           .unionByName(fact.withColumn("product_key", fact.product_key * None)))
    wh.append(FACT, bad)
    report = _report(wh, DAYS[0])
    assert not report["no_nulls_in_required_columns"]["passed"]
    assert report["no_duplicate_natural_keys"]["observed"] == 1
    assert not report["referential_integrity"]["passed"]
    assert report["referential_integrity"]["observed"] == 2


def test_daily_run_success_failure_and_exception(spark, tmp_path):
    clean = spark.createDataFrame([observation(f"k{i}", DAYS[0], "F", 9.0, i) for i in range(10)],
                                  OBS_SCHEMA)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = str(tmp_path / "exports")
    summary = daily_run(wh, clean, DAYS[0], out).first()
    assert (summary["status"], summary["rows_in"], summary["rows_loaded"], summary["rows_rejected"],
            summary["checks_passed"]) == ("success", 10, 10, 0, 6)

    bad = spark.createDataFrame([observation("neg", DAYS[1], "F", -1.0, 50)], OBS_SCHEMA)
    with pytest.raises(RunFailed) as failed:
        daily_run(wh, bad, DAYS[1], out)
    # One row against a baseline of ten also fails the drift check.
    assert failed.value.summary.first()["failed_check_names"] == [
        "price_within_plausible_range", "row_count_drift"]
    assert wh.read(FACT).filter("sku = 'neg'").count() == 1
    status = read_export(spark, f"{out}/v_run_log_status.csv",
                         view_frames(wh)["v_run_log_status"].schema).first()
    assert status["latest_run_status"] == "failed" and status["total_runs"] == 2

    with pytest.raises(Exception):
        daily_run(wh, clean.drop("ingest_seq"), DAYS[2], out)
    last = runs.current_runs(wh.read("run_log")).orderBy("run_id").collect()[-1]
    assert (last["status"], last["rows_in"], last["failed_check_names"]) == ("failed", 0, "[]")
    assert {f"{v}.csv" for v in EXPORTED_VIEWS} <= set(os.listdir(out))


def test_csv_export_dialect_round_trip(spark, tmp_path):
    # Made-up titles with a comma, quotes, an ampersand and non-Latin text.
    titles = ['Salt, Pepper & "Spice"', "Łódź — Ōsaka ☕", "  padded  "]
    rows = [observation(f"c{i}", DAYS[0], "Cooking", 10.0 + i, i, title=t) for i, t in enumerate(titles)]
    rows.append(observation("c9", DAYS[0], "Cooking", 40.0, 9, title="Pricey"))
    wh = _warehouse(spark, tmp_path, rows)
    out = str(tmp_path / "exports")
    from shelfwatch.plans.views import export_views
    written = {r["view_name"]: r["rows_written"] for r in export_views(spark, wh, out).collect()}
    assert written["v_sku_daily_metrics"] == 4 and written["v_repricing_shortlist"] == 1
    whole = [p for view in EXPORTED_VIEWS[1:] for p in os.listdir(f"{out}/{view}.csv") if p.endswith(".csv")]
    assert len(whole) == 3
    frames = view_frames(wh)
    back = read_export(spark, f"{out}/v_sku_daily_metrics.csv", frames["v_sku_daily_metrics"].schema)
    assert sorted(r["title"] for r in back.collect()) == sorted(titles + ["Pricey"])
    assert back.filter("day_over_day_change is null").count() == 4
    parts = [p for p in os.listdir(f"{out}/v_sku_daily_metrics.csv") if p.endswith(".csv")]
    text = "".join(open(f"{out}/v_sku_daily_metrics.csv/{p}", encoding="utf-8", newline="").read()
                   for p in parts)
    assert text.startswith("sku,collection_date,title,category_name,")
    assert '"Salt, Pepper & ""Spice"""' in text and "\r\n" in text
    assert ",,," in text
