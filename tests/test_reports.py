"""Report, page and warehouse-summary jobs agree with their SQL statements."""

import pytest

from shelfwatch import jobs, sql_checks
from shelfwatch.schemas import OBSERVATION_COLUMNS
from helpers import assert_same_rows, duck

CASES = [
    ("category_latest_snapshot", jobs.category_latest_snapshot, ["category_name"]),
    ("sku_latest_kpis", jobs.sku_latest_kpis, ["sku"]),
    ("shortlist_history", jobs.shortlist_history, ["sku", "collection_date"]),
    ("shortlist_top_n", jobs.shortlist_top_n, ["sku"]),
    ("shortlist_summary", jobs.shortlist_summary, ["collection_date"]),
    ("persistent_overpricing", jobs.persistent_overpricing, ["sku", "first_date"]),
    ("like_for_like_price_index", jobs.like_for_like_price_index, ["category_name", "collection_date"]),
    ("overpricing_sales_effect", jobs.overpricing_sales_effect, ["category_name", "overpriced"]),
    ("restated_shortlists", jobs.restated_shortlists, ["sku", "collection_date"]),
    ("cross_shop_prices", jobs.cross_shop_prices, ["sku", "collection_date"]),
    ("trace_collection_days", jobs.trace_collection_days, ["day"]),
    ("sku_price_history", jobs.sku_price_history, ["sku", "collection_date"]),
    ("run_log_status", jobs.run_log_status, ["total_runs"]),
    ("run_failure_breakdown", jobs.run_failure_breakdown, ["name"]),
    ("latest_pages", jobs.latest_pages, ["collection_date", "url"]),
    ("archive_fetch_summary", jobs.archive_fetch_summary, ["collection_date"]),
    ("seed_urls", jobs.seed_urls, ["base_url", "category_slug"]),
    ("quality_history", jobs.quality_history, ["collection_date", "name"]),
    ("constraint_violations", jobs.constraint_violations, ["rule"]),
    ("warehouse_tables", jobs.warehouse_tables, ["table_name"]),
    ("price_alerts", jobs.price_alerts, ["sku", "collection_date"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, key):
    data_dir = request.getfixturevalue(which)
    actual = job(spark, data_dir).toPandas()
    expected = duck(data_dir, sql_checks.statement(name))
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, key)


def test_approximate_median_rank_error(spark, odd_dir):
    approx = jobs.approx_category_median(spark, odd_dir).toPandas()
    ranks = duck(odd_dir, "with f as (" + sql_checks.statement("latest_observations") + ") "
                 "select category as category_name, collection_date, current_price, "
                 "row_number() over (partition by category, collection_date order by current_price) r, "
                 "count(*) over (partition by category, collection_date) n from f")
    import pandas as pd
    for df in (approx, ranks):
        df["collection_date"] = pd.to_datetime(df["collection_date"])
    merged = approx.merge(ranks, on=["category_name", "collection_date"])
    merged = merged[merged["current_price"] == merged["approx_median_price"]]
    ok = merged[(merged["r"] - merged["n"] / 2).abs() <= 0.01 * merged["n"] + 1]
    assert set(zip(ok["category_name"], ok["collection_date"])) == set(
        zip(approx["category_name"], approx["collection_date"]))


def test_newest_date_steps_back_to_a_valid_row(spark, tmp_path):
    rows = [("a", "t", "c", 1.0, 1.0, "2024-01-01"), ("a", "t", "c", 1.0, None, "2024-01-02"), (None, "t", "c", 1.0, 1.0, "2024-01-03")]
    names = ["sku", "title", "category", "list_price", "current_price", "day"]
    missing = [f"cast(null as string) {name}" for name in OBSERVATION_COLUMNS if name not in [*names, "collection_date"]]
    table = spark.createDataFrame(rows, names).selectExpr("*", "cast(day as date) collection_date", *missing)
    table.write.parquet(f"{tmp_path}/some/price_observations.parquet")
    table.where("current_price is null").write.parquet(f"{tmp_path}/none/price_observations.parquet")
    assert str(jobs.newest_collection_date(spark, f"{tmp_path}/some")) == "2024-01-01"
    assert jobs.newest_collection_date(spark, f"{tmp_path}/none") is None
