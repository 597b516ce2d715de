"""Building blocks checked against brute force: rounding, calendar, keys, as-of lookup, HTML."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shelfwatch.functions import html
from shelfwatch.functions.calendar import calendar_columns
from shelfwatch.functions.keys import with_sequential_keys
from shelfwatch.functions.links import resolve_url
from shelfwatch.functions.rounding import round_half_away
from shelfwatch.operators.dimensions import version_in_force


def test_rounding_half_away_from_zero(spark):
    values = [1.005, 2.675, -1.005, 0.125, -0.125, 12.3449, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert out == [1.01, 2.68, -1.01, 0.13, -0.13, 12.34, 0.0, None]


def test_calendar_matches_python_over_twenty_years(spark):
    days = [dt.date(2015, 1, 1) + dt.timedelta(days=i) for i in range(366 * 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["date_key"]: r for r in calendar_columns(df, "d").collect()}
    for d in days:
        r = got[d]
        assert r["week_of_year"] == int(d.strftime("%W")), d
        assert r["day_of_week"] == int(d.strftime("%w"))
        assert r["is_weekend"] == (1 if d.weekday() >= 5 else 0)
        assert (r["year"], r["month"], r["day"]) == (d.year, d.month, d.day)
    assert got[dt.date(2026, 1, 1)]["week_of_year"] == 0
    assert got[dt.date(2026, 3, 1)]["day_of_week"] == 0


def test_sequential_keys_are_consecutive_in_order(spark):
    names = [f"name-{random.Random(i).randint(0, 10**6):07d}-{i}" for i in range(500)]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    keyed = with_sequential_keys(df, "key", 40, ["name"]).collect()
    by_name = sorted((r["name"], r["key"]) for r in keyed)
    assert [k for _, k in by_name] == list(range(41, 41 + len(names)))


def test_version_lookup_equals_brute_force(spark):
    rng = random.Random(7)
    versions, rows = [], []
    for s in range(30):
        starts = sorted(rng.sample(range(60), rng.randint(1, 6)))
        for i, a in enumerate(starts):
            b = starts[i + 1] if i + 1 < len(starts) else None
            versions.append((f"s{s}", dt.date(2026, 1, 1) + dt.timedelta(days=a),
                             None if b is None else dt.date(2026, 1, 1) + dt.timedelta(days=b),
                             s * 100 + i))
        for day in rng.sample(range(60), 10):
            rows.append((f"s{s}", dt.date(2026, 1, 1) + dt.timedelta(days=day)))
    vdf = spark.createDataFrame(versions, "sku string, valid_from date, valid_to date, product_key bigint")
    rdf = spark.createDataFrame(rows, "sku string, collection_date date")
    got = {(r["sku"], r["collection_date"]): r["version_product_key"]
           for r in version_in_force(rdf, vdf, carry=("product_key",)).collect()}
    for sku, day in rows:
        want = [k for s, a, b, k in versions if s == sku and a <= day and (b is None or day < b)]
        assert got[(sku, day)] == (want[0] if want else None)


def test_html_reader_implied_end_tags_and_text():
    # Made-up markup with unclosed cells, list items and paragraphs.
    page = ('<div class="product_main"><h1> Caf&eacute; &amp; Tea\n</h1>'
            '<p class="star-rating Four">x<p>y</div>'
            '<ul class="breadcrumb"><li><a>Home</a><li><a>Books</a><li><a> Poetry </a></ul>'
            '<table class="table table-striped"><tr><th>UPC<td> abc <tr><th>UPC<td>def'
            '<tr><th>Availability<td>In stock (3 available)</table>')
    fields = html.product_fields(page)
    assert fields["title"] == "Café & Tea"
    assert fields["crumbs"] == ["Home", "Books", "Poetry"]
    assert (fields["rating_tag"], fields["rating_word"]) == (True, "Four")
    assert fields["attributes"] == {"UPC": "def", "Availability": "In stock (3 available)"}
    hrefs, nxt = html.listing_links('<article class="x product_pod"><h3><a href="a&amp;b.html">'
                                    '</h3></article><li class="current next"><a href="page-2.html">')
    assert (hrefs, nxt) == (["a&b.html"], "page-2.html")


def test_link_resolution(spark):
    base = "https://s.example.test/catalogue/category/books/c_1/index.html"
    df = spark.createDataFrame([(base, "../../../x_2/index.html"), (base, "page-2.html"),
                                (base, "https://other.example.test/a.html"), (base, None)],
                               "base string, href string")
    out = [r[0] for r in df.select(resolve_url(F.col("base"), F.col("href"))).collect()]
    assert out == ["https://s.example.test/catalogue/x_2/index.html",
                   "https://s.example.test/catalogue/category/books/c_1/page-2.html",
                   "https://other.example.test/a.html", None]


def test_bucketed_price_statistics_equal_brute_force(spark):
    from shelfwatch.operators.category_stats import price_histogram, rank_columns

    rng = random.Random(5)
    grid = [-5.0, 0.0, 0.99, 1.0, 1.01, 1.99, 2.0, 12.5, 999999.0] + [round(rng.uniform(0, 40), 2)
                                                                       for _ in range(30)]
    rows = [(f"g{g}", rng.choice(grid)) for g in range(4) for _ in range(rng.randint(1, 60))]
    df = spark.createDataFrame(rows, "grp string, price double")
    stats = rank_columns(price_histogram(df, ["grp"], "price")).collect()
    for r in stats:
        prices = sorted(p for g, p in rows if g == r["grp"])
        n = len(prices)
        assert r["group_size"] == n
        assert r["n_below"] == sum(p < r["price"] for p in prices)
        assert r["price_rank"] == 1 + sum(p > r["price"] for p in prices)
        assert r["group_median"] == (prices[(n - 1) // 2] + prices[n // 2]) / 2
