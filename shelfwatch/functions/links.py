"""Relative link resolution in Arrow batches."""

from __future__ import annotations

from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def join_url(base: str | None, href: str | None) -> str | None:
    """``urljoin``, leaving an href that is no valid reference as it is."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return href


def _resolve(base: pd.Series, href: pd.Series) -> pd.Series:
    return pd.Series([join_url(b, h) for b, h in zip(base, href)], dtype=object)


def resolve_url(base: Column, href: Column) -> Column:
    """``href`` resolved against ``base`` by RFC 3986 reference resolution.

    Absolute hrefs stay as they are; ``..`` and ``.`` segments are removed.
    Runs as an Arrow-batched pandas UDF.
    """
    return F.pandas_udf(_resolve, T.StringType())(base, href)
