"""Overpriced spells and the like-for-like index, worked out by hand."""

import datetime as dt
import math

import pytest

from shelfwatch.operators import metrics, reports

DAYS = [dt.date(2026, 3, 1) + dt.timedelta(days=2 * k) for k in range(6)]


def test_spells_skip_missing_days_and_end_at_the_next_row(spark):
    premiums = {"a": [0.2, 0.15, 0.3, 0.31, None, 0.16], "b": [0.1, None, 0.5], "c": [0.15]}
    rows = [(sku, DAYS[k], premium) for sku, each in premiums.items() for k, premium in enumerate(each)]
    depth = spark.createDataFrame(rows, "sku string, collection_date date, premium_to_category_median double")
    found = sorted(map(tuple, metrics.overpriced_spells(depth, DAYS[5]).collect()))
    assert found == [("a", DAYS[0], DAYS[0], 1, 0.2, DAYS[1], False), ("a", DAYS[2], DAYS[3], 2, 0.31, DAYS[4], False),
                     ("a", DAYS[5], DAYS[5], 1, 0.16, None, True), ("b", DAYS[2], DAYS[2], 1, 0.5, None, False)]
    assert metrics.overpriced_spells(depth.limit(0), None).collect() == []


@pytest.mark.parametrize("factor", [1.0, 3.0])
def test_index_follows_the_same_products_only(spark, factor):
    prices = [("a", 0, 10.0), ("a", 1, 12.0), ("a", 3, 6.0), ("b", 0, 20.0), ("b", 1, 20.0), ("new", 1, 150.0), ("odd", 0, 5.0), ("odd", 1, 9e5)]
    rows = [(sku, DAYS[k], "F", price * factor) for sku, k, price in prices] + [("a", DAYS[4], "G", 99.0)]
    f = spark.createDataFrame(rows, "sku string, collection_date date, category string, current_price double")
    found = {(r["category_name"], r["collection_date"]): tuple(r)[2:] for r in metrics.like_for_like_index(f, 0.01, 500.0).collect()}
    second = math.sqrt(12 / 10)
    expected = {("F", DAYS[0]): (0, 1, 100), ("F", DAYS[1]): (2, second, 100 * second), ("F", DAYS[3]): (1, 0.5, 50 * second), ("G", DAYS[4]): (0, 1, 100)}
    assert found == {key: pytest.approx(value) for key, value in expected.items()}


def test_prices_against_other_shops(spark):
    # (sku, title, shop, price): one book in three shops, spelled in several ways, and twice in the cheapest.
    rows = [("a1", "The Sea", "https://a.test", 10.0), ("a2", "the  sea ", "https://a.test", 12.0), ("b1", "THE SEA", "https://b.test", 11.0),
            ("c1", "The\xa0Sea", "https://c.test", 11.0), ("c2", " ", "https://c.test", 5.0), ("b2", " ", "https://b.test", 5.0), ("d1", "The Sea", "https://d.test", 900.0)]
    table = spark.createDataFrame([(sku, DAYS[0], title, f"{shop}/catalogue/{sku}/index.html", price) for sku, title, shop, price in rows]
                                  + [("e1", DAYS[1], "The Sea", "https://e.test", 1.0)],
                                  "sku string, collection_date date, title string, source_url string, current_price double")
    found = {r["sku"]: tuple(r)[3:] for r in reports.cross_shop_prices(table, 0.01, 500.0).collect()}
    assert found == {
        "a1": ("https://a.test", 10.0, 2, 11.0, "https://b.test", -1 / 11), "a2": ("https://a.test", 12.0, 2, 11.0, "https://b.test", 1 / 11),
        "b1": ("https://b.test", 11.0, 2, 10.0, "https://a.test", 0.1), "c1": ("https://c.test", 11.0, 2, 10.0, "https://a.test", 0.1),
        "c2": ("https://c.test", 5.0, 0, None, None, None), "b2": ("https://b.test", 5.0, 0, None, None, None),
        "e1": ("https://e.test", 1.0, 0, None, None, None)}
