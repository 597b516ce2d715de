"""Crawl and extraction over a small hand-built shop (all pages made up for the test)."""

import datetime as dt
import gzip
import json
import os

import pytest

from shelfwatch.operators import crawl
from shelfwatch.sources import archive

SHOP = "https://shop.example.test"
D1 = dt.date(2026, 8, 29)
T0 = dt.datetime(2026, 8, 29, 6, 0, 0)


def listing(links, next_href=None, extra=""):
    pods = "".join(
        f'<li class="col"><article class="product_pod"><p class="star-rating Two"></p>'
        f'<h3><a href="{h}" title="x">x</a></h3></article></li>' for h in links)
    nxt = f'<li class="next"><a href="{next_href}">next</a></li>' if next_href else ""
    return f"<html><body>{extra}<ol>{pods}</ol><ul class='pager'>{nxt}</ul></body></html>"


def product(upc="aaa", title="Title", crumbs=("Home", "Books", "Travel"), rating="Three",
            price="£12.50", avail="In stock (7 available)", reviews="0", unclosed=False):
    crumb = "".join(f'<li><a href="#">{c}</a></li>' for c in crumbs)
    rows = [("UPC", upc), ("Price (excl. tax)", price), ("Price (incl. tax)", price),
            ("Tax", "£0.00"), ("Availability", avail), ("Number of reviews", reviews)]
    if unclosed:
        table = "".join(f"<tr><th>{k}<td>\n  {v}\n" for k, v in rows if v is not None)
    else:
        table = "".join(f"<tr><th>{k}</th><td>{v}</td></tr>" for k, v in rows if v is not None)
    star = f'<p class="star-rating {rating}"><i></i></p>' if rating is not None else ""
    h1 = f"<h1>{title}</h1>" if title is not None else ""
    also = ('<section><article class="product_pod"><p class="star-rating Five"></p>'
            '<h3><a href="../elsewhere_9/index.html">x</a></h3></article></section>')
    return (f'<html><body><ul class="breadcrumb">{crumb}<li class="active">{title}</li></ul>'
            f'<div class="col-sm-6 product_main">{h1}{star}</div>'
            f'<table class="table table-striped">{table}</table>{also}</body></html>')


def cat(slug, page="index.html"):
    return f"{SHOP}/catalogue/category/books/{slug}/{page}"


def prod(name):
    return f"{SHOP}/catalogue/{name}/index.html"


PAGES = [
    # travel: index -> page-2 -> page-3 (page-3 never archived)
    (cat("travel_2"), 200, 0, listing(["../../../p-one_1/index.html", "../../../p-two_2/index.html",
                                       "../../../p-one_1/index.html"], "page-2.html")),
    (cat("travel_2", "page-2.html"), 200, 1, listing(["../../../p-bad_3/index.html",
                                                      "../../../p-late_4/index.html"], "page-3.html")),
    # loop: index -> page-2 -> page-3 -> page-2
    (cat("loop_5"), 200, 2, listing(["../../../p-err_5/index.html"], "page-2.html")),
    (cat("loop_5", "page-2.html"), 200, 3, listing([], "page-3.html")),
    (cat("loop_5", "page-3.html"), 200, 4, listing(["../../../p-two_2/index.html"], "page-2.html")),
    (prod("p-one_1"), 200, 5, product(upc="u1", title="Fish &amp; Chips", unclosed=True,
                                      price="£1,234.50", avail="In stock (19 available)")),
    (prod("p-two_2"), 200, 6, product(upc="u2", title="Two", crumbs=(), rating="Seven",
                                      reviews=None)),
    (prod("p-bad_3"), 200, 7, product(upc=None, title="Bad")),
    (prod("p-err_5"), 404, 8, "<html>not found</html>"),
    (prod("p-late_4"), 500, 9, "<html>oops</html>"),
    (prod("p-late_4"), 200, 10, product(upc="u4", title="Late", rating=None)),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(D1, url, status, T0 + dt.timedelta(seconds=s), html) for url, status, s, html in PAGES]
    # An exact repeat and a refetch of the same URL within the same microsecond.
    rows.append(rows[0])
    return spark.createDataFrame(rows, "collection_date date, url string, status_code int, "
                                       "fetched_at timestamp, html string")


@pytest.fixture(scope="module")
def targets(spark):
    return spark.createDataFrame([(SHOP, "travel_2"), (SHOP, "loop_5"), (SHOP, "travel_2"),
                                  (SHOP, "empty_9")], "base_url string, category_slug string")


def test_latest_pages_keeps_last_fetch(pages):
    latest = {r["url"]: r for r in crawl.latest_pages(pages).collect()}
    assert len(latest) == len({p[0] for p in PAGES})
    assert latest[prod("p-late_4")]["status_code"] == 200


def test_listing_links_and_resolution(pages):
    latest = crawl.latest_pages(pages)
    links = {r["page_url"]: r for r in crawl.extract_listing_links(latest).collect()}
    assert links[cat("travel_2")]["product_hrefs"] == [
        "../../../p-one_1/index.html", "../../../p-two_2/index.html", "../../../p-one_1/index.html"]
    assert links[cat("travel_2")]["next_href"] == "page-2.html"
    assert links[cat("loop_5", "page-2.html")]["product_hrefs"] == []
    resolved = crawl.resolve_links(crawl.extract_listing_links(latest)).collect()
    urls = {(r["page_url"], r["link_kind"], r["position"]): r["url"] for r in resolved}
    assert urls[(cat("travel_2"), "product", 0)] == prod("p-one_1")
    assert urls[(cat("travel_2"), "next", -1)] == cat("travel_2", "page-2.html")


def test_discovery_follows_chains_and_stops_at_loops(pages, targets):
    latest = crawl.latest_pages(pages)
    links = crawl.extract_listing_links(latest)
    resolved = crawl.resolve_links(links)
    seeds = crawl.seed_urls(targets)
    assert seeds.count() == 3
    chains = crawl.chain_pages(seeds, links, resolved)
    found = crawl.discover_products(chains, resolved).orderBy("seed_url", "position").collect()
    travel = [(r["position"], r["product_url"]) for r in found if r["seed_url"] == cat("travel_2")]
    assert travel == [(0, prod("p-one_1")), (1, prod("p-two_2")), (2, prod("p-one_1")),
                      (3, prod("p-bad_3")), (4, prod("p-late_4"))]
    loop = [(r["position"], r["product_url"]) for r in found if r["seed_url"] == cat("loop_5")]
    assert loop == [(0, prod("p-err_5")), (1, prod("p-two_2"))]
    pending = {(r["url"], r["kind"]) for r in
               crawl.pending_urls(seeds, chains, resolved, pages, D1).collect()}
    assert pending == {(cat("travel_2", "page-3.html"), "listing"), (cat("empty_9"), "listing")}


def test_product_extraction_rules(pages):
    latest = crawl.latest_pages(pages)
    products = {r["source_url"]: r for r in crawl.extract_products(latest).collect()}
    one = products[prod("p-one_1")]
    assert one["error"] is None
    assert one["sku"] == "u1" and one["title"] == "Fish & Chips" and one["category"] == "Travel"
    assert one["price_incl_tax"] == 1.0
    assert one["available_count"] == 19 and one["rating"] == 3 and one["num_reviews"] == 0
    two = products[prod("p-two_2")]
    assert two["category"] == "Unknown" and two["rating"] == 0 and two["num_reviews"] == 0
    assert products[prod("p-bad_3")]["error"] is not None
    assert products[prod("p-bad_3")]["sku"] is None
    # No rating in the product block: the document's first star rating (another book's) counts.
    assert products[prod("p-late_4")]["error"] is None
    assert products[prod("p-late_4")]["rating"] == 5
    errors = {(r["url"], r["reason"]) for r in
              crawl.extraction_errors(latest, crawl.extract_products(latest)).collect()}
    assert errors == {(prod("p-bad_3"), "parse"), (prod("p-err_5"), "status")}


def test_archive_round_trip(spark, pages, tmp_path):
    root = str(tmp_path / "archive")
    archive.write_archive(pages, root)
    back = archive.read_archive(spark, root)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, pages.collect()))
    assert archive.read_archive(spark, root, dt.date(2026, 1, 1)).count() == 0
    new = spark.createDataFrame([(prod("p-new_7"), 200, "<html></html>")],
                                "url string, status_code int, html string")
    before = back.count()
    after = archive.append_pages(spark, root, D1, new)
    assert after.count() == before + 1
    stamp = after.filter(f"url = '{prod('p-new_7')}'").first()["fetched_at"]
    assert stamp is not None and stamp.microsecond is not None


def test_archive_reads_multi_member_gzip_and_blank_lines(spark, tmp_path):
    root = tmp_path / "gz"
    root.mkdir()
    line = {"url": prod("p-one_1"), "status_code": 200,
            "fetched_at": "2026-08-30T06:00:00.123456+00:00", "html": "<html></html>"}
    with open(root / "2026-08-30.jsonl.gz", "wb") as fh:
        fh.write(gzip.compress((json.dumps(line) + "\n\n").encode()))
        fh.write(gzip.compress((json.dumps(line) + "\n").encode()))
    rows = archive.read_archive(spark, str(root), "2026-08-30").collect()
    assert len(rows) == 2
    assert rows[0]["collection_date"] == dt.date(2026, 8, 30)
    assert rows[0]["fetched_at"] == dt.datetime(2026, 8, 30, 6, 0, 0, 123456)
    with open(root / "2026-08-31.jsonl.gz", "wb") as fh:
        fh.write(gzip.compress(b'{"url": "x", "status_code": \n'))
    with pytest.raises(Exception):
        archive.read_archive(spark, str(root), "2026-08-31").collect()
    assert os.path.exists(root / "2026-08-31.jsonl.gz")


def test_long_chain_with_a_late_loop(spark):
    # Eleven listing pages, one product each; the last links back to page 3.
    def page(n):
        return cat("long_7", "index.html" if n == 1 else f"page-{n}.html")

    rows = []
    for n in range(1, 12):
        nxt = f"page-{n + 1}.html" if n < 11 else "page-3.html"
        rows.append((D1, page(n), 200, T0, listing([f"../../../item-{n}_1/index.html"], nxt)))
    pages = spark.createDataFrame(rows, "collection_date date, url string, status_code int, "
                                        "fetched_at timestamp, html string")
    targets = spark.createDataFrame([(SHOP, "long_7")], "base_url string, category_slug string")
    links = crawl.extract_listing_links(crawl.latest_pages(pages))
    resolved = crawl.resolve_links(links)
    chains = crawl.chain_pages(crawl.seed_urls(targets), links, resolved)
    assert sorted((r["step"], r["page_url"]) for r in chains.collect()) == [
        (n - 1, page(n)) for n in range(1, 12)]
    found = crawl.discover_products(chains, resolved).orderBy("position").collect()
    assert [(r["position"], r["product_url"]) for r in found] == [
        (n - 1, prod(f"item-{n}_1")) for n in range(1, 12)]
