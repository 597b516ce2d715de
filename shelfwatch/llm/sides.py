"""Join sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.session import scratch_dir


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    What reads it later starts from the files, also after an executor is lost.
    """
    path = scratch_dir(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small_side(table: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a stored table for broadcast if its rows, written as text, take up to ``max_bytes``.

    A larger one is returned as it is, for a shuffled join with the same result.
    """
    size = table.agg(F.sum(F.length(F.to_json(F.struct(*table.columns))) + 32)).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table
