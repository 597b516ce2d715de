"""Crawl the page archive: latest fetches, listing chains, product extraction.

The archive is a table of fetches (collection_date, url, status_code,
fetched_at, html).  Listing pages chain through next-page links; product
pages carry the product record.  HTML is read by ``functions.html`` inside
Arrow batches (``mapInArrow``); everything else, including the typing rules
of extracted fields, is Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch.functions import html as html_reader
from shelfwatch.functions.keys import running_total
from shelfwatch.functions.links import resolve_url
from shelfwatch.session import ship_package

LISTING_PATH = r"/catalogue/category/"
PRODUCT_PATH = r"^/catalogue/[^/]+/index\.html$"
SEED_TEMPLATE = "%s/catalogue/category/books/%s/index.html"
# Star-rating words and the ratings they stand for; any other word is 0.
RATING_WORDS = {"Zero": 0, "One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
# First unsigned number of a money field: signs are dropped and it stops at a comma.
MONEY_PATTERN = r"([0-9]+\.?[0-9]*)"
# "In stock (N available)"; (?U) lets \s match a no-break space.
AVAILABLE_PATTERN = r"(?U)\((\d+)\s+available\)"
GBP = "GBP"


def url_path(url: Column) -> Column:
    """The path of a URL as it is written, also if it holds characters a strict parser refuses."""
    return F.regexp_extract(url, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)


def is_listing(url: Column) -> Column:
    return F.coalesce(url_path(url).contains(LISTING_PATH), F.lit(False))


def is_product(url: Column) -> Column:
    path = url_path(url)
    return F.coalesce(path.rlike(PRODUCT_PATH) & ~path.startswith("/catalogue/category/"),
                      F.lit(False))


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per (collection_date, url): the fetch with the latest fetched_at.

    Equal fetch times fall back to the greater html (code point order, which
    is UTF-8 byte order).  ``max_by`` combines map-side, so a URL refetched
    many times never gathers its copies in one task.
    """
    best = F.max_by(F.struct("status_code", "fetched_at", "html"),
                    F.struct("fetched_at", "html"))
    return (pages.groupBy("collection_date", "url").agg(best.alias("_p"))
            .select("collection_date", "url", "_p.status_code", "_p.fetched_at", "_p.html"))


def archive_fetch_summary(pages: DataFrame) -> DataFrame:
    """Per archive date: fetches, distinct and refetched URLs, error and late fetches."""
    next_midnight = F.to_timestamp(F.date_add("collection_date", 1))
    per_url = pages.groupBy("collection_date", "url").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status_code") != 200).alias("errors"),
        F.count_if(F.col("fetched_at") >= next_midnight).alias("late"))
    return per_url.groupBy("collection_date").agg(
        F.sum("n").alias("fetches"),
        F.count(F.lit(1)).alias("distinct_urls"),
        F.count_if(F.col("n") > 1).alias("refetched_urls"),
        F.sum("errors").alias("error_fetches"),
        F.sum("late").alias("late_fetches"))


# Pages that a task turns into Python objects at a time.
PAGES_AT_ONCE = 64


def _few_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices, so that memory follows a few pages and not the size of a batch."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


# --- listing pages ----------------------------------------------------------

_LINKS_SCHEMA = pa.schema([("collection_date", pa.date32()), ("page_url", pa.string()),
                           ("product_hrefs", pa.list_(pa.string())), ("next_href", pa.string())])
LINKS_SPARK_SCHEMA = T.StructType([
    T.StructField("collection_date", T.DateType()), T.StructField("page_url", T.StringType()),
    T.StructField("product_hrefs", T.ArrayType(T.StringType())),
    T.StructField("next_href", T.StringType())])


def _links_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        hrefs, nexts = [], []
        for page in cols["html"]:
            found, nxt = html_reader.listing_links(page)
            hrefs.append(found)
            nexts.append(nxt)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["collection_date"], pa.date32()), pa.array(cols["url"], pa.string()),
             pa.array(hrefs, pa.list_(pa.string())), pa.array(nexts, pa.string())],
            schema=_LINKS_SCHEMA)


def listing_pages(latest: DataFrame) -> DataFrame:
    """Latest status-200 fetches of category listing pages."""
    return latest.filter((F.col("status_code") == 200) & is_listing(F.col("url")))


def extract_listing_links(latest: DataFrame) -> DataFrame:
    """Per listing page: its product hrefs in document order and its next-page href."""
    ship_package(latest.sparkSession)
    pages = listing_pages(latest).select("collection_date", "url", "html")
    return pages.mapInArrow(_links_batches, LINKS_SPARK_SCHEMA)


def resolve_links(links: DataFrame) -> DataFrame:
    """One row per link, resolved against its page URL (RFC 3986)."""
    ship_package(links.sparkSession)
    products = links.select("collection_date", "page_url",
                            F.posexplode("product_hrefs").alias("position", "href"))
    products = products.select("collection_date", "page_url", F.lit("product").alias("link_kind"),
                               F.col("position").cast("int"), "href")
    nexts = links.filter(F.col("next_href").isNotNull()).select(
        "collection_date", "page_url", F.lit("next").alias("link_kind"),
        F.lit(-1).alias("position"), F.col("next_href").alias("href"))
    both = products.unionByName(nexts)
    return both.select("collection_date", "page_url", "link_kind", "position",
                       resolve_url(F.col("page_url"), F.col("href")).alias("url"))


def seed_urls(targets: DataFrame) -> DataFrame:
    """Each distinct (shop, category slug) with its first listing URL."""
    return (targets.select("base_url", "category_slug").distinct()
            .withColumn("seed_url", F.format_string(SEED_TEMPLATE, "base_url", "category_slug")))


def chain_pages(seeds: DataFrame, links: DataFrame, resolved: DataFrame) -> DataFrame:
    """Pages of each seed's next-page chain per date: (collection_date, seed_url, step, page_url).

    A chain runs from its seed through next-page links while the next page is
    an archived status-200 listing page of that date, and stops before a page
    already on it (a pagination loop).  Path doubling keeps the number of
    rounds logarithmic in the chain length: ``jump`` maps each page to the
    page ``span`` steps ahead (squared every round), and each round shifts
    every known (step, page) of a chain by ``span``.  When a round finds no
    page new to its chain, the walk can only repeat itself, so it stops; a
    page's step is its first visit.  Each round's tables are checkpointed.
    """
    valid = links.select("collection_date", F.col("page_url").alias("page"))
    jump = (resolved.filter(F.col("link_kind") == "next")
            .select("collection_date", F.col("page_url").alias("page"), F.col("url").alias("jump"))
            .join(valid.withColumnRenamed("page", "jump"), ["collection_date", "jump"], "left_semi")
            .checkpoint())
    # A chain starts on each date where its seed page is an archived listing page.
    walked = (valid.join(seeds.select(F.col("seed_url").alias("page"), "seed_url").distinct(), "page")
              .select("collection_date", "seed_url", F.lit(0).alias("step"), "page")
              .checkpoint())
    span = 1
    while True:
        shifted = (walked.join(jump, ["collection_date", "page"])
                   .select("collection_date", "seed_url", (F.col("step") + span).alias("step"),
                           F.col("jump").alias("page")))
        unseen = shifted.join(walked, ["collection_date", "seed_url", "page"], "left_anti")
        if not unseen.take(1):
            break
        walked = walked.unionByName(shifted).checkpoint()
        ahead = jump.select("collection_date", F.col("page").alias("jump"),
                            F.col("jump").alias("_further"))
        jump = (jump.join(ahead, ["collection_date", "jump"])
                .select("collection_date", "page", F.col("_further").alias("jump")).checkpoint())
        span *= 2
    return (walked.groupBy("collection_date", "seed_url", "page").agg(F.min("step").alias("step"))
            .select("collection_date", "seed_url", "step", F.col("page").alias("page_url")))


def discover_products(chains: DataFrame, resolved: DataFrame) -> DataFrame:
    """Product URLs of each chain in page order: (collection_date, seed_url, position, product_url).

    A page's links are offset by the number of product links on the chain's
    earlier pages: a distributed running total over pages in (date, seed,
    step) order, made chain-relative by each chain's starting total, so even
    a chain of very many pages is spread over many tasks.
    """
    products = resolved.filter(F.col("link_kind") == "product").select(
        "collection_date", "page_url", F.col("position").alias("link_pos"),
        F.col("url").alias("product_url"))
    per_page = (products.groupBy("collection_date", "page_url")
                .agg(F.count(F.lit(1)).alias("n_links")))
    pages = chains.join(per_page, ["collection_date", "page_url"], "left").fillna(0, ["n_links"])
    chain_key = ["collection_date", "seed_url"]
    pages = running_total(pages, "n_links", chain_key + ["step"], "_through_all")
    starts = pages.groupBy(*chain_key).agg(
        F.min(F.col("_through_all") - F.col("n_links")).alias("_start"))
    pages = (pages.join(starts, chain_key)
             .withColumn("offset", F.col("_through_all") - F.col("_start") - F.col("n_links")))
    return (pages.join(products, ["collection_date", "page_url"])
            .select("collection_date", "seed_url",
                    (F.col("offset") + F.col("link_pos")).cast("int").alias("position"),
                    "product_url"))


def follow_listings(pages: DataFrame, targets: DataFrame) -> dict[str, DataFrame]:
    """Crawl a page table: its latest pages, seeds, listing chains, resolved links and discovered products."""
    latest = latest_pages(pages)
    links = extract_listing_links(latest).checkpoint()
    resolved = resolve_links(links).checkpoint()
    seeds = seed_urls(targets)
    chains = chain_pages(seeds, links, resolved)
    return {"latest": latest, "seeds": seeds, "chains": chains, "resolved": resolved,
            "discovered": discover_products(chains, resolved)}


def pending_urls(seeds: DataFrame, chains: DataFrame, resolved: DataFrame,
                 archived: DataFrame, run_date) -> DataFrame:
    """URLs a date's crawl wants but the archive lacks, with their kind.

    Wanted: every seed, and the next-page and product links of listing
    pages on a chain.  Any archived fetch of (date, url), whatever its
    status, makes a URL not pending.
    """
    d = F.lit(run_date).cast("date")
    on_chain = chains.filter(F.col("collection_date") == d).select("collection_date", "page_url")
    links = (resolved.filter(F.col("collection_date") == d)
             .join(on_chain, ["collection_date", "page_url"], "left_semi")
             .select("url", F.when(F.col("link_kind") == "next", F.lit("listing"))
                     .otherwise(F.lit("product")).alias("kind")))
    wanted = seeds.select(F.col("seed_url").alias("url"), F.lit("listing").alias("kind")).unionByName(links)
    have = archived.filter(F.col("collection_date") == d).select("url").distinct()
    return (wanted.join(have, "url", "left_anti")
            .groupBy("url").agg(F.min("kind").alias("kind"))
            .select(d.alias("collection_date"), "url", "kind"))


# --- product pages -------------------------------------------------------------

_PRODUCT_RAW = pa.schema([
    ("collection_date", pa.date32()), ("source_url", pa.string()), ("title", pa.string()),
    ("crumbs", pa.list_(pa.string())), ("rating_tag", pa.bool_()), ("rating_word", pa.string()),
    ("attributes", pa.map_(pa.string(), pa.string()))])
PRODUCT_RAW_SCHEMA = T.StructType([
    T.StructField("collection_date", T.DateType()), T.StructField("source_url", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("crumbs", T.ArrayType(T.StringType())),
    T.StructField("rating_tag", T.BooleanType()), T.StructField("rating_word", T.StringType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType()))])


def _product_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_pages(batches):
        cols = batch.to_pydict()
        fields = [html_reader.product_fields(page) for page in cols["html"]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(cols["collection_date"], pa.date32()), pa.array(cols["url"], pa.string()),
             pa.array([f["title"] for f in fields], pa.string()),
             pa.array([f["crumbs"] for f in fields], pa.list_(pa.string())),
             pa.array([f["rating_tag"] for f in fields], pa.bool_()),
             pa.array([f["rating_word"] for f in fields], pa.string()),
             pa.array([list(f["attributes"].items()) for f in fields],
                      pa.map_(pa.string(), pa.string()))],
            schema=_PRODUCT_RAW)


def product_pages(latest: DataFrame) -> DataFrame:
    """Latest fetches (any status) of product pages."""
    return latest.filter(is_product(F.col("url")))


def _attr(name: str) -> Column:
    return F.try_element_at(F.col("attributes"), F.lit(name))


def _money(name: str, pattern: str = MONEY_PATTERN) -> Column:
    found = F.regexp_extract(F.coalesce(_attr(name), F.lit("")), pattern, 1)
    return F.nullif(F.replace(found, F.lit(","), F.lit("")), F.lit("")).try_cast("double")


# A comma between a digit and exactly three more separates thousands.
GROUPED_MONEY_PATTERN = r"([0-9]+(?:,[0-9]{3}(?![0-9]))*\.?[0-9]*)"
MONEY_FIELDS = {"price_excl_tax": "Price (excl. tax)", "price_incl_tax": "Price (incl. tax)", "tax": "Tax"}


PRODUCT_COLUMNS = ["collection_date", "source_url", "sku", "title", "category", "price_excl_tax",
                   "price_incl_tax", "tax", "availability_text", "available_count", "rating",
                   "num_reviews", "error"]


def typed_products(raw: DataFrame) -> DataFrame:
    """Type the raw fields with Spark expressions and name the first problem as ``error``."""
    words = F.create_map(*[x for w, r in RATING_WORDS.items() for x in (F.lit(w), F.lit(r))])
    reviews_raw = _attr("Number of reviews")
    typed = raw.select(
        "collection_date", "source_url",
        _attr("UPC").alias("sku"),
        F.col("title"),
        F.coalesce(F.try_element_at("crumbs", F.lit(-1)), F.lit("Unknown")).alias("category"),
        _money("Price (excl. tax)").alias("price_excl_tax"),
        _money("Price (incl. tax)").alias("price_incl_tax"),
        _money("Tax").alias("tax"),
        F.coalesce(_attr("Availability"), F.lit("")).alias("availability_text"),
        F.nullif(F.regexp_extract(F.coalesce(_attr("Availability"), F.lit("")),
                                  AVAILABLE_PATTERN, 1), F.lit("")).try_cast("int")
        .alias("available_count"),
        F.when(F.col("rating_tag"), F.coalesce(F.try_element_at(words, F.col("rating_word")),
                                               F.lit(0))).alias("rating"),
        F.when(reviews_raw.isNull(), F.lit(0)).otherwise(reviews_raw.try_cast("int"))
        .alias("num_reviews"),
        reviews_raw.alias("_reviews_raw"),
    )
    error = (F.when(F.col("sku").isNull(), F.lit("missing UPC"))
             .when(F.col("title").isNull(), F.lit("missing title"))
             .when(F.col("rating").isNull(), F.lit("missing star rating"))
             .when(F.col("price_excl_tax").isNull(), F.lit("missing price (excl. tax)"))
             .when(F.col("price_incl_tax").isNull(), F.lit("missing price (incl. tax)"))
             .when(F.col("tax").isNull(), F.lit("missing tax"))
             .when(F.col("num_reviews").isNull(), F.lit("non-integer number of reviews")))
    typed = typed.withColumn("error", error)
    ok = F.col("error").isNull()
    return typed.select("collection_date", "source_url",
                        *[F.when(ok, F.col(c)).alias(c) for c in PRODUCT_COLUMNS[2:-1]], "error")


def product_fields(latest: DataFrame) -> DataFrame:
    """The untyped fields of each status-200 latest product page."""
    ship_package(latest.sparkSession)
    pages = product_pages(latest).filter(F.col("status_code") == 200).select(
        "collection_date", "url", "html")
    return pages.mapInArrow(_product_batches, PRODUCT_RAW_SCHEMA)


def extract_products(latest: DataFrame) -> DataFrame:
    """The product record of each status-200 latest product page."""
    return typed_products(product_fields(latest))


def grouped_prices(raw: DataFrame) -> DataFrame:
    """The money fields of each page, read with thousands separators.

    ``extract_products`` reads a price up to its first comma ('£1,234.50' as
    1.0).  Whether a field holds a number at all is the same in both readings.
    """
    return raw.select("collection_date", "source_url", *(
        _money(label, GROUPED_MONEY_PATTERN).alias(f"read_{name}") for name, label in MONEY_FIELDS.items()))


def extraction_errors(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Product pages without a record: failed latest fetch ('status') or failed parse ('parse')."""
    pages = product_pages(latest).select("collection_date", "url", "status_code")
    failed_fetch = pages.filter(F.col("status_code") != 200).withColumn("reason", F.lit("status"))
    failed_parse = (products.filter(F.col("error").isNotNull())
                    .select("collection_date", F.col("source_url").alias("url"))
                    .join(pages, ["collection_date", "url"])
                    .withColumn("reason", F.lit("parse")))
    return failed_fetch.unionByName(failed_parse).select(
        "collection_date", "url", "status_code", "reason")


OBSERVATION_FROM_PAGE = ["sku", "collection_date", "title", "category", "list_price",
                         "current_price", "currency", "available_count", "rating", "source_url",
                         "price_excl_tax", "price_incl_tax", "tax", "availability_text",
                         "num_reviews"]


def build_observations(discovered: DataFrame, products: DataFrame) -> DataFrame:
    """Pair every discovered product URL with its extracted record (without ingest_seq).

    The list and selling price are the tax-inclusive page price; the
    currency is pounds.  A URL discovered twice gives two rows.
    """
    good = products.filter(F.col("error").isNull()).drop("error")
    paired = discovered.join(good.withColumnRenamed("source_url", "product_url"),
                             ["collection_date", "product_url"])
    return paired.select(
        "sku", "collection_date", "title", "category",
        F.col("price_incl_tax").alias("list_price"), F.col("price_incl_tax").alias("current_price"),
        F.lit(GBP).alias("currency"), "available_count", "rating",
        F.col("product_url").alias("source_url"), "price_excl_tax", "price_incl_tax", "tax",
        "availability_text", "num_reviews", "seed_url", "position")
