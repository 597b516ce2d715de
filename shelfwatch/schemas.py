"""Fixed schemas of every input, warehouse table and archive record.

Nothing is inferred from data: sources read with these schemas and sinks
write them, so an empty warehouse still scans with the right columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DBL, I, L, TS, B = (T.StringType(), T.DateType(), T.DoubleType(), T.IntegerType(),
                          T.LongType(), T.TimestampType(), T.BooleanType())


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One extracted product record with its price, in delivery order (ingest_seq).
OBSERVATIONS = struct(
    ("sku", S), ("collection_date", D), ("title", S), ("category", S),
    ("list_price", DBL), ("current_price", DBL), ("currency", S),
    ("available_count", I), ("rating", I), ("source_url", S),
    ("price_excl_tax", DBL), ("price_incl_tax", DBL), ("tax", DBL),
    ("availability_text", S), ("num_reviews", I), ("ingest_seq", L),
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

# One archived fetch of a page.
RAW_PAGES = struct(
    ("collection_date", D), ("url", S), ("status_code", I), ("fetched_at", TS), ("html", S),
)
# A line of a gzip JSON Lines archive: the date lives in the archive's name.
ARCHIVE_LINE = struct(("url", S), ("status_code", I), ("fetched_at", TS), ("html", S))

CRAWL_TARGETS = struct(("base_url", S), ("category_slug", S))

DIM_CATEGORY = struct(("category_key", L), ("category_name", S))

DIM_PRODUCT = struct(
    ("product_key", L), ("sku", S), ("title", S), ("category_key", L), ("category_name", S),
    ("rating", I), ("source_url", S), ("valid_from", D), ("valid_to", D), ("is_current", I),
)

DIM_DATE = struct(
    ("date_key", D), ("year", I), ("month", I), ("day", I),
    ("day_of_week", I), ("week_of_year", I), ("is_weekend", I),
)

# ingest_seq of the delivery a row came from: a later delivery replaces a row,
# an earlier one never does, whatever order batches are loaded in.
FACT_PRICE_DAILY = struct(
    ("sku", S), ("collection_date", D), ("product_key", L), ("category_key", L),
    ("list_price", DBL), ("current_price", DBL), ("currency", S),
    ("available_count", I), ("loaded_at", TS), ("ingest_seq", L),
)

RUN_LOG = struct(
    ("run_id", L), ("run_date", D), ("started_at", TS), ("finished_at", TS),
    ("rows_in", L), ("rows_loaded", L), ("rows_rejected", L),
    ("checks_passed", I), ("checks_failed", I), ("failed_check_names", S),
    ("status", S), ("duration_seconds", DBL),
)

# Observations refused by the warehouse, all columns kept, with the reason.
QUARANTINE = T.StructType(OBSERVATIONS.fields + [T.StructField("reason", S, True)])
# collection_date moved last: the quarantine is partitioned by it.
QUARANTINE = T.StructType([f for f in QUARANTINE.fields if f.name != "collection_date"]
                          + [T.StructField("collection_date", D, True)])

# What each day's row said about its product.  The fact does not keep it, and a
# late row may turn any stored day into the start of a product version.
PRODUCT_DAYS = struct(("sku", S), ("title", S), ("category", S), ("rating", I), ("source_url", S),
                      ("collection_date", D))

# Product pages that yielded no record.
EXTRACTION_ERRORS = struct(("collection_date", D), ("url", S), ("status_code", I), ("reason", S))

# What the latest fetch of each product page gave; fetch time and body decide which one that is.
PAGE_OUTCOMES = struct(
    ("source_url", S), ("sku", S), ("title", S), ("category", S), ("price_excl_tax", DBL), ("price_incl_tax", DBL),
    ("tax", DBL), ("availability_text", S), ("available_count", I), ("rating", I), ("num_reviews", I), ("error", S),
    ("fetched_at", TS), ("html", S), ("collection_date", D),
)

CHECK_RESULT = struct(("name", S), ("passed", B), ("observed", DBL), ("detail", S))

WAREHOUSE_TABLES = {
    "dim_category": DIM_CATEGORY,
    "dim_product": DIM_PRODUCT,
    "dim_date": DIM_DATE,
    "fact_price_daily": FACT_PRICE_DAILY,
    "run_log": RUN_LOG,
}
