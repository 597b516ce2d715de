"""shelfwatch: a Spark-native retail price-monitoring warehouse.

Archived shop pages and daily price observations become a star schema
(category, date and type-2 product dimensions plus a daily price fact),
checked for data quality and summarised as price metrics, dashboard
reports, SQL views and CSV exports.  Every job is a DataFrame plan; only
counts and check outcomes ever reach the Spark driver.
"""

__version__ = "0.1.0"
