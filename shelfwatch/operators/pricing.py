"""Selling prices from a price feed, for observations read off archived pages.

A page shows one price.  What a product really sold for may be known from
elsewhere: a feed with one price per SKU and date.  A known price wins over the
page's, whatever its value, as judging prices is left to the quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.dimensions import version_in_force

FEED_KEY = ["sku", "collection_date"]


def last_known_prices(f: DataFrame, observations: DataFrame) -> DataFrame:
    """A feed from earlier days: the price of each SKU's latest daily row on or before a date.

    Looks up only the SKUs and dates of ``observations``; those without an
    earlier row are not in the feed.
    """
    since = f.select("sku", F.col("collection_date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "current_price")
    wanted = observations.select(*FEED_KEY).distinct()
    found = version_in_force(wanted, since, carry=("current_price",))
    return found.select(*FEED_KEY, F.col("version_current_price").alias("current_price")).where("current_price is not null")


def with_feed_prices(observations: DataFrame, feed: DataFrame | None) -> DataFrame:
    """Observations with the feed's selling price for their SKU and date, else their list price.

    The feed adds and removes no rows: of several prices for one SKU and date
    the highest counts, and a null one is none.  Without a feed nothing changes.
    """
    if feed is None:
        return observations
    prices = feed.groupBy(*FEED_KEY).agg(F.max("current_price").alias("_known"))
    return (observations.join(prices, FEED_KEY, "left")
            .withColumn("current_price", F.coalesce("_known", "list_price")).select(*observations.columns))


def priced_from_feed(observations: DataFrame, feed: DataFrame | None) -> dict:
    """How many observations of each date have a price in the feed."""
    if feed is None:
        return {}
    known = observations.join(feed.where("current_price is not null"), FEED_KEY, "left_semi")
    return {row["collection_date"]: row["count"] for row in known.groupBy("collection_date").count().collect()}
