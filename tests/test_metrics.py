"""Metric jobs agree with their SQL statements on the small and the odd tables."""

import pytest

from shelfwatch import jobs, sql_checks
from helpers import assert_same_rows, duck

CASES = [
    ("latest_observations", jobs.latest_observations, ["sku", "collection_date"]),
    ("observation_validation", jobs.observation_validation, ["sku", "collection_date", "ingest_seq", "reason"]),
    ("price_change", jobs.price_change, ["sku", "collection_date"]),
    ("price_volatility", jobs.price_volatility, ["sku", "collection_date"]),
    ("category_rank", jobs.category_rank, ["sku", "collection_date"]),
    ("category_median", jobs.category_median, ["category_name", "collection_date"]),
    ("discount_depth", jobs.discount_depth, ["sku", "collection_date"]),
    ("sku_daily_metrics", jobs.sku_daily_metrics, ["sku", "collection_date"]),
    ("repricing_shortlist", jobs.repricing_shortlist, ["sku"]),
    ("assortment_changes", jobs.assortment_changes, ["category_name", "collection_date"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, job, key):
    data_dir = request.getfixturevalue(which)
    actual = job(spark, data_dir).toPandas()
    expected = duck(data_dir, sql_checks.statement(name))
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, key)


def test_category_overview_matches_sql(spark, odd_dir):
    actual = jobs.category_overview(spark, odd_dir).toPandas()
    expected = duck(odd_dir, sql_checks.statement("category_overview"))
    assert_same_rows(actual, expected, ["category_name", "collection_date"],
                     columns=list(expected.columns))
    assert actual["category_key"].notna().all()
    assert actual.groupby("category_name")["category_key"].nunique().max() == 1


def test_daily_metrics_are_not_shuffled(spark, odd_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.sku_daily_metrics(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # The plan is printed from its result down: the last shuffle deals rows to their product's windows.
    assert plan.split("Exchange ")[1].startswith("hashpartitioning(sku")
