"""Prices from a feed, and daily runs that start from archived pages."""

import datetime as dt
import os

import pytest

from shelfwatch.operators import crawl, pricing
from shelfwatch.plans.collect import repair_misread_prices
from shelfwatch.plans.daily import RunFailed, run_archive
from shelfwatch.plans.views import EXPORTED_VIEWS
from shelfwatch.plans.warehouse import fact_with_natural_keys
from shelfwatch.sources.warehouse import FACT, Warehouse
from test_crawl import D1, SHOP, T0, cat, listing, prod, product

D2 = D1 + dt.timedelta(days=1)
ROWS = "sku string, collection_date date, list_price double, current_price double, note int"
FEED = "sku string, collection_date date, current_price double"


def test_known_prices_win(spark):
    found = spark.createDataFrame([("a", D1, 5.0, 5.0, 1), ("a", D1, 6.0, 6.0, 2), ("b", D1, 7.0, 7.0, 3), ("c", D1, 8.0, 8.0, 4), ("a", D2, 9.0, 9.0, 5)], ROWS)
    feed = spark.createDataFrame([("a", D1, 0.0), ("b", D1, -2.5), ("c", D1, None), ("A", D2, 1.0), ("z", D1, 3.0)], FEED)
    priced = {r["note"]: (r["list_price"], r["current_price"]) for r in pricing.with_feed_prices(found, feed).collect()}
    assert priced == {1: (5.0, 0.0), 2: (6.0, 0.0), 3: (7.0, -2.5), 4: (8.0, 8.0), 5: (9.0, 9.0)}
    assert pricing.priced_from_feed(found, feed) == {D1: 3}
    assert pricing.with_feed_prices(found, None) is found


def test_last_known_prices_look_back(spark):
    days = [D1 + dt.timedelta(days=k) for k in range(-3, 3)]
    f = spark.createDataFrame([("a", days[0], 1.0), ("a", days[2], 2.0), ("a", days[4], 3.0), ("b", days[5], 4.0)], FEED)
    wanted = spark.createDataFrame([(sku, day) for sku in "abc" for day in (days[1], days[2], D1, days[4])] * 2, "sku string, collection_date date")
    found = {(r["sku"], r["collection_date"]): r["current_price"] for r in pricing.last_known_prices(f, wanted).collect()}
    assert found == {("a", days[1]): 1.0, ("a", days[2]): 2.0, ("a", D1): 2.0, ("a", days[4]): 3.0}


def test_from_pages_to_exports(spark, tmp_path):
    def day_pages(day, prices):
        links = [f"../../../p-{sku}/index.html" for sku in [*prices, "broken"]]
        rows = [(day, cat("travel_2"), 200, T0, listing(links)), (day, prod("p-broken"), 200, T0, "<html>half a pa")]
        return rows + [(day, prod(f"p-{sku}"), 200, T0, product(upc=sku, title=sku, price=price)) for sku, price in prices.items()]

    # On the second day one price is implausible, which a check reports.
    pages = spark.createDataFrame(day_pages(D2, {"a": "£12.00", "b": "£900.00"}) + day_pages(D1, {"a": "£10.00", "b": "£20.00"}),
                                  "collection_date date, url string, status_code int, fetched_at timestamp, html string")
    targets = spark.createDataFrame([(SHOP, "travel_2")], "base_url string, category_slug string")
    feed = spark.createDataFrame([("a", D1, 8.0), ("a", D2, 9.0)], FEED)
    warehouse, exports = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "exports")

    def run():
        with pytest.raises(RunFailed) as failed:
            run_archive(warehouse, pages, targets, exports, lambda found: feed)
        return [tuple(r) for r in failed.value.summary.collect()], sorted(map(tuple, fact_with_natural_keys(warehouse).collect()))

    summary, facts = run()
    assert summary == [(D1, 2, 2, 0, 1, 6, 0, [], "success"), (D2, 2, 2, 0, 1, 5, 1, ["price_within_plausible_range"], "failed")]
    assert [(f[0], f[1], f[4], f[5]) for f in facts] == [("a", D1, 10.0, 8.0), ("a", D2, 12.0, 9.0), ("b", D1, 20.0, 20.0), ("b", D2, 900.0, 900.0)]
    assert {r["url"] for r in warehouse.read("extraction_errors").collect()} == {prod("p-broken")}
    assert {f"{view}.csv" for view in EXPORTED_VIEWS} <= set(os.listdir(exports))
    log = warehouse.read("run_log").orderBy("run_id").collect()
    assert [(r["run_id"], r["run_date"], r["status"]) for r in log] == [(1, D1, "success"), (2, D2, "failed")]

    first_delivery = warehouse.read(FACT).agg({"ingest_seq": "max"}).first()[0]
    assert run()[1] == facts
    assert warehouse.read(FACT).agg({"ingest_seq": "min"}).first()[0] > first_delivery


def test_prices_with_thousands_separators(spark):
    read = {"£1,234.50": 1234.5, "£12,50": 12.0, "£1,234,567.8": 1234567.8, "£1,2345": 1.0, "1,234": 1234.0, "0.5,123": 0.5,
            "1,234,56": 1234.0, "£,123": 123.0, "£7.": 7.0, "free": None, None: None}
    rows = [(D1, str(k), {"Tax": price} if price else {}) for k, price in enumerate(read)]
    fields = spark.createDataFrame(rows, "collection_date date, source_url string, attributes map<string,string>")
    found = {int(r["source_url"]): r["read_tax"] for r in crawl.grouped_prices(fields).collect()}
    assert [found[k] for k in range(len(read))] == list(read.values())


def test_misread_prices_are_repaired_once(spark, tmp_path):
    prices = {"a": "£1,234.50", "b": "£2,000.00", "c": "£30.00"}
    links = [f"../../../p-{sku}/index.html" for sku in [*prices, "a"]]
    pages = spark.createDataFrame([(D1, cat("travel_2"), 200, T0, listing(links))] + [
        (D1, prod(f"p-{sku}"), 200, T0, product(upc=sku, title=sku, price=price)) for sku, price in prices.items()],
        "collection_date date, url string, status_code int, fetched_at timestamp, html string")
    # The second target repeats the first's pages.
    targets = spark.createDataFrame([(SHOP, "travel_2")] * 2, "base_url string, category_slug string")
    feed = lambda found: spark.createDataFrame([("b", D1, 1500.0), ("c", D1, None)], FEED)
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    facts = lambda: [(f[0], f[4], f[5]) for f in sorted(map(tuple, fact_with_natural_keys(warehouse).collect()))]

    with pytest.raises(RunFailed):  # a misread price lies far below the feed's implausible one
        run_archive(warehouse, pages, targets, str(tmp_path / "exports"), feed)
    assert facts() == [("a", 1.0, 1.0), ("b", 2.0, 1500.0), ("c", 30.0, 30.0)]
    for _ in range(2):
        repaired = repair_misread_prices(warehouse, pages, targets, feed).orderBy("sku").collect()
        assert [tuple(r)[2:] for r in repaired] == [("a", True, 1.0, 1234.5, 1234.5), ("b", True, 2.0, 2000.0, 1500.0), ("c", False, 30.0, 30.0, 30.0)]
        assert facts() == [("a", 1234.5, 1234.5), ("b", 2000.0, 1500.0), ("c", 30.0, 30.0)]
