"""A stream of fetched pages that is stopped in the middle of a batch ends with the batch result."""

import datetime as dt

import pytest

from shelfwatch.operators import crawl
from shelfwatch.sources import archive
from shelfwatch.sources.warehouse import Warehouse
from shelfwatch.streaming import extract_stream
from test_crawl import D1, T0, prod, product

PAGES = "collection_date date, url string, status_code int, fetched_at timestamp, html string"


def fetch(name, minute, status=200, **fields):
    return (D1, prod(name), status, T0 + dt.timedelta(minutes=minute), product(upc=name, title=name, **fields))


def test_a_stop_loses_no_outcome(spark, tmp_path, monkeypatch):
    waves = [[fetch("p-a", 1), fetch("p-b", 2), fetch("p-c", 3, status=500)],
             [fetch("p-b", 9, price="£7.00"), fetch("p-c", 8), fetch("p-a", 0, price="£1.00"), fetch("p-d", 7, status=404)]]
    root, out, checkpoint = (str(tmp_path / name) for name in ("archive", "out", "checkpoint"))

    def arrive(wave):
        archive.write_archive(spark.createDataFrame(wave, PAGES), root)

    def extract():
        extract_stream.extract_stream(spark, root, out, checkpoint).awaitTermination()

    arrive(waves[0])
    extract()
    before = sorted(map(str, extract_stream.read_outcomes(spark, out).collect()))
    arrive(waves[1])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("stage", "publish"):
        monkeypatch.setattr(Warehouse, step, stop)
        with pytest.raises(Exception):
            extract()
        monkeypatch.undo()
        assert sorted(map(str, extract_stream.read_outcomes(spark, out).collect())) == before
    extract()
    expected = extract_stream.outcomes(spark.createDataFrame(waves[0] + waves[1], PAGES)).select(*crawl.PRODUCT_COLUMNS)
    found = extract_stream.read_outcomes(spark, out)
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))
    assert {r["sku"]: r["price_incl_tax"] for r in found.collect() if r["sku"]} == {"p-a": 12.5, "p-b": 7.0, "p-c": 12.5}
