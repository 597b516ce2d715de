"""Pages that are not well formed: deep nesting, stray characters, odd URLs and hrefs."""

import datetime as dt
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from shelfwatch.functions import html
from shelfwatch.functions.links import join_url
from shelfwatch.operators.crawl import _links_batches, _product_batches, is_listing, is_product


def test_text_and_deep_nesting():
    depth = 5000
    page = f"<div class=product_main><h1>A < B &amp; Salt </i> Pepper</h1></div>{'<div>' * depth}<p class='star-rating Two'>{'</div>' * depth}"
    fields = html.product_fields(page)
    assert fields["title"] == "A < B & Salt  Pepper" and fields["rating_word"] == "Two"
    assert html.parse("<p> a <b> b </b><!-- c --> d </p>").text() == "abd"


def test_malformed_hrefs_stay_as_they_are():
    assert join_url("http://a.test/x/y.html", "../z") == "http://a.test/z"
    assert join_url("http://a.test/", "http://[x/y") == "http://[x/y"
    assert join_url(None, "x") is None


def test_urls_a_strict_parser_refuses(spark):
    urls = {"http://a.test/catalogue/a b|c_1/index.html": (False, True), "http://a.test/catalogue/category/books/x y/index.html": (True, False),
            "http://a.test/catalogue/book_1/index.html?q=/catalogue/category/": (False, True), "no url": (False, False), None: (False, False)}
    rows = spark.createDataFrame([(url,) for url in urls], "url string").select("url", is_listing(F.col("url")), is_product(F.col("url"))).collect()
    assert {row[0]: (row[1], row[2]) for row in rows} == urls


def test_memory_does_not_follow_the_size_of_a_batch():
    # Made-up pages: little text, much filling.
    page = "<article class=product_pod><h3><a href=x>x</a></h3></article><!--" + "-" * 50_000 + "-->"
    day = dt.date(2026, 1, 1)
    batch = pa.RecordBatch.from_pydict({"collection_date": [day] * 1000, "url": ["u"] * 1000, "html": [page] * 1000})
    for read in (_links_batches, _product_batches):
        tracemalloc.start()
        rows = sum(out.num_rows for out in read(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert rows == 1000 and peak < 15_000_000
