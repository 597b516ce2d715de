"""Parquet storage of the warehouse tables, published in versions.

Every write goes to a new folder ``<root>/<table>/load=<id>``.  What a table
consists of is stated by the newest file in ``<root>/_versions``: for each
table (and collection date, where it is partitioned by date) the loads that
hold its rows.  A load stages all its tables and then publishes them together
by writing one such file, so a stop at any point leaves the previous version
complete and in force, and a retry starts from it.

The product dimension is dealt to buckets by SKU, so that a load rewrites only
the buckets of products it changes.

A table that was never written reads as an empty DataFrame with its schema.
``clean_up`` removes what neither the tables in force nor their previous state
need.  One load at a time may publish to a root.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch import schemas
from shelfwatch.session import configure
from shelfwatch.sources import files

FACT = "fact_price_daily"
PRODUCTS = "dim_product"
PRODUCT_BUCKETS = 16
# Loads write the same texts for every day, which this packs more tightly than the default.
COMPRESSION = "zstd"


def product_bucket(sku: Column) -> Column:
    """The bucket of the product dimension that holds a SKU's versions."""
    return F.pmod(F.xxhash64(sku), F.lit(PRODUCT_BUCKETS)).cast("int")


def dated(day) -> str:
    """The partition folder of a collection date."""
    return f"collection_date={day}"


# Callbacks by warehouse root: they hear of changes made through any object.
_LISTENERS: dict[str, dict[str, Callable[[], None]]] = {}
# Folders and version files that this process wrote; nothing else is ever removed.
_MADE: set[str] = set()


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._staged: list[str] = []
        self._pending: dict[str, tuple[str, list[str]]] = {}

    def on_change(self, name: str, callback: Callable[[], None]) -> None:
        """Call ``callback()`` after every change of this root; a ``name`` holds one callback."""
        _LISTENERS.setdefault(self.root, {})[name] = callback

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def version(self) -> dict[str, dict]:
        """The loads in force: table -> partition folder ("" if undivided) -> load folders.

        ``loads`` lists each load's partition folders, ``previous`` holds what
        was in force of each table before its last change.
        """
        return files.newest_state(self.spark, self.path("_versions"))[1]

    def read(self, table: str, without: Collection[str] = ()) -> DataFrame:
        """The rows of a table in force, but for those in the partition folders ``without``."""
        schema, state = _schema(table), self.version()
        parts = {part: held for part, held in state.get(table, {}).items() if part not in without}
        loads = sorted({load for held in parts.values() for load in held})
        if not loads:
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(
            *(os.path.join(self.path(table), load) for load in loads))
        # Partitions that a later load replaced: a filter on folder names, so they are not opened.
        stale = [f"{load}/{part}" for load in loads for part in state["loads"][load] if load not in parts.get(part, [])]
        if stale:
            column = stale[0].partition("/")[2].partition("=")[0]
            value = F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))
            df = df.filter(~F.concat(F.lit("load="), "load", F.lit(f"/{column}="), value).isin(stale))
        return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])

    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              cluster_by: str = "sku") -> DataFrame:
        """Write ``df`` as a new load of a table and read it back; ``publish`` puts it in force."""
        schema = _schema(table)
        load = f"load=v{uuid.uuid4().hex}"
        path = os.path.join(self.path(table), load)
        typed = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        if table == PRODUCTS:
            typed, partition_by = typed.withColumn("bucket", product_bucket(F.col("sku"))), ["bucket"]
        _MADE.add(path)
        if partition_by:
            # Each task covers some keys of a week (or bucket), so files are few per folder
            # and a large date is still split across many tasks.  A product's texts, which
            # seldom change within a week, are sent together and compress.
            spans = [F.trunc(name, "week") if name == "collection_date" else F.col(name) for name in partition_by]
            typed = typed.repartitionByRange(*spans, cluster_by).sortWithinPartitions(*partition_by, cluster_by)
            typed.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        else:
            typed.write.parquet(path, compression=COMPRESSION)
        parts = [name for name in files.names(self.spark, path) if "=" in name] if partition_by else [""]
        self._pending[table] = (load, parts)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def publish(self, *tables: str, add: bool = False, drop: dict[str, Collection[str]] | None = None) -> None:
        """Put the staged loads of the tables in force, all at once.

        They replace the whole table or, where partitioned, exactly the
        partitions they hold; with ``add`` they are added to the rows already
        there.  ``drop`` names partition folders that go, by table.
        """
        number, state = files.newest_state(self.spark, self.path("_versions"))
        listed, previous, drop = state.setdefault("loads", {}), state.setdefault("previous", {}), drop or {}
        for table in {*tables, *drop}:
            held = state.get(table, {})
            previous[table] = held
            state[table] = held = {part: loads for part, loads in held.items() if part not in drop.get(table, ())}
            if table in tables:
                load, parts = self._pending.pop(table)
                listed[load] = parts
                for part in parts:
                    held[part] = [*(held.get(part, []) if add else []), load]
        needed = {load for _, load, _ in _needed(state)}
        state["loads"] = {load: parts for load, parts in listed.items() if load in needed}
        files.write_state(self.spark, self.path("_versions"), number + 1, state)
        _MADE.add(self.path(f"_versions/{number + 1:012d}.json"))
        for callback in list(_LISTENERS.get(self.root, {}).values()):
            callback()

    def clean_up(self) -> dict[str, int]:
        """Remove superseded data that this process wrote; the bytes freed of each table.

        What is in force stays, and so does what was in force before each
        table's last change, as someone may still be reading it.  Data written
        by other processes stays as well.  Run it while no load is under way;
        a stop leaves every table readable.
        """
        number, state = files.newest_state(self.spark, self.path("_versions"))
        needed, freed = _needed(state), {}
        for table in files.names(self.spark, self.root):
            for load in files.names(self.spark, self.path(table)) if not table.startswith("_") else []:
                path = os.path.join(self.path(table), load)
                if path not in _MADE:
                    continue
                held = {part for _, one, part in needed if one == load}
                parts = [part for part in files.names(self.spark, path) if "=" in part]
                for unneeded in [os.path.join(path, part) for part in parts if part not in held] if held else [path]:
                    freed[table] = freed.get(table, 0) + files.stored_bytes(self.spark, unneeded)
                    files.remove_tree(self.spark, unneeded)
        for name in files.names(self.spark, self.path("_versions")):
            path = self.path(f"_versions/{name}")
            if path in _MADE and name < f"{number - 1:012d}.json":
                files.remove_tree(self.spark, path)
        return freed

    def clean_up_report(self) -> DataFrame:
        """Clean up; each of the five tables with its rows, read back afterwards, and the bytes freed."""
        freed = self.clean_up()
        sizes = [(name, freed.get(name, 0)) for name in schemas.WAREHOUSE_TABLES]
        return self.row_counts().join(self.spark.createDataFrame(sizes, "table_name string, bytes_freed bigint"), "table_name")

    def stage_rows(self, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result of this run in the staging folder.

        A written table cuts the lineage: later steps and retries read the
        finished rows instead of recomputing them from changing tables.
        """
        staged_path = self._new_staging("rows")
        df.write.mode("overwrite").parquet(staged_path, compression=COMPRESSION)
        return self.spark.read.parquet(staged_path)

    def _new_staging(self, name: str) -> str:
        path = os.path.join(self.root, "_staging", f"{name}-{uuid.uuid4().hex}")
        self._staged.append(path)
        return path

    def drop_staging(self) -> None:
        """Remove the staging folders this object created, once their data is published.

        Only paths made by this run are removed, through the file system of
        the warehouse root (local, HDFS or object store alike).
        """
        while self._staged:
            files.remove_tree(self.spark, self._staged.pop())

    def write_partitions(self, table: str, df: DataFrame) -> None:
        """Replace the dates present in ``df``."""
        self.stage(table, df, ["collection_date"], "sku" if "sku" in df.columns else "url")
        self.publish(table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace a table that is not partitioned."""
        self.stage(table, df)
        self.publish(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to a table."""
        self.stage(table, df, ["collection_date"] if table == FACT else None)
        self.publish(table, add=True)

    def row_counts(self) -> DataFrame:
        """Rows of the five tables; a run counts once, not once for each of its log events."""
        counted = {"run_log": lambda rows: rows.select("run_id").distinct()}
        rows = [(name, counted.get(name, lambda rows: rows)(self.read(name)).count())
                for name in schemas.WAREHOUSE_TABLES]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")


def _needed(state: dict) -> set[tuple[str, str, str]]:
    """(table, load folder, partition folder) of all that is in force or was before a table's last change."""
    now = {table: held for table, held in state.items() if table not in ("loads", "previous")}
    return {(table, load, part) for held_by in (now, state.get("previous", {})) for table, held in held_by.items()
            for part, loads in held.items() for load in loads}


def _schema(table: str):
    return schemas.WAREHOUSE_TABLES.get(table) or _EXTRA_TABLES[table]


_EXTRA_TABLES = {
    "product_days": schemas.PRODUCT_DAYS,
    "quarantine": schemas.QUARANTINE,
    "extraction_errors": schemas.EXTRACTION_ERRORS,
    "page_outcomes": schemas.PAGE_OUTCOMES,
}
