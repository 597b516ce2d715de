"""Near-copy groups: SimHash fingerprints linked by Hamming distance through vantage points."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.workers import prepare_workers
from shelfwatch.session import scratch_dir


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, as a signed integer; 0 without a word.

    A-Z are lower-cased, words split at ASCII blanks, shingles hashed with
    XXH64 (seed 42); a bit is set if more than half of the shingles have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()][:max(1, len(words) - shingle + 1)]
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65_536):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in
                           zip(starts[at:at + 65_536], ends[at:at + 65_536], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts)).view("<i8")[0])


def near_links(points: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that join distinct fingerprints into the same groups as all pairs within ``radius``.

    The points are sorted by their distance to a vantage point; by the
    triangle inequality a point's partners lie within ``radius`` of its own
    distance, so only that stretch is searched.  Each point is reached once,
    which leaves at most one link a point instead of all pairs of a group.
    """
    points = points.view(np.uint64)  # of a negative number, bitwise_count counts the absolute value's bits
    if len(points) <= 128:  # mostly strangers: one table of distances shows it
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= radius
        points = points[near.sum(axis=1) > 1]
    sources: list[int] = []
    targets: list[int] = []
    distance = np.bitwise_count(points ^ points[:1]).astype(np.int64)
    order = np.argsort(distance, kind="stable")
    left, distance = points[order], distance[order]
    reached: list[tuple[int, int]] = []
    while len(left) or reached:
        if not reached:
            reached.append((left[0], distance[0]))
            left, distance = left[1:], distance[1:]
        point, away = reached.pop()
        low, high = np.searchsorted(distance, [away - radius, away + radius + 1])
        hits = low + np.flatnonzero(np.bitwise_count(left[low:high] ^ point) <= radius)
        if len(hits):
            sources += [int(point.view(np.int64))] * len(hits)
            targets += left[hits].view(np.int64).tolist()
            reached += zip(left[hits], distance[hits], strict=True)
            left, distance = np.delete(left, hits), np.delete(distance, hits)
    return sources, targets


def _shard_keys(fingerprint: Column, radius: int, blocks: int) -> Column:
    """One key for each way to pick ``blocks - radius`` of the blocks the bits are cut into.

    Two fingerprints within ``radius`` bits agree in at least that many blocks
    and so share a key.
    """
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key = F.lit(number).cast("bigint")
        for k in chosen:
            width = cuts[k + 1] - cuts[k]
            key = F.shiftleft(key, width).bitwiseOR(
                F.shiftrightunsigned(fingerprint, cuts[k]).bitwiseAND(F.lit((1 << width) - 1)))
        keys.append(key)
    return F.array(*keys)


def link_fingerprints(fingerprints: DataFrame, radius: int, shard_limit: int = 2000) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``radius`` bits.

    Fingerprints are dealt into shards by agreeing bit blocks, more and
    narrower ones as the table grows.  A shard with over ``shard_limit``
    members is cut again by distance to a vantage point: rings of
    ``2 * radius`` bits, where members within ``radius`` of a ring's outer
    boundary also go to the next one.  No pair is missed at any size.
    """
    prepare_workers(fingerprints.sparkSession)
    count, blocks = fingerprints.count(), radius + 1
    while blocks < 2 * radius and count >> (64 * (blocks - radius) // blocks) > 64:
        blocks += 1
    dealt = fingerprints.select("fingerprint", F.explode(_shard_keys(F.col("fingerprint"), radius, blocks)).alias("shard"))
    large = dealt.groupBy("shard").agg(F.count("*").alias("members"), F.min("fingerprint").alias("vantage")).where(
        F.col("members") > shard_limit).select("shard", "vantage")
    away = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
    ring = F.floor(away / (2 * radius)).cast("int")
    rings = F.when(F.col("vantage").isNull(), F.array(F.lit(0))).when(
        away % (2 * radius) >= radius, F.array(ring, ring + 1)).otherwise(F.array(ring))
    sharded = dealt.join(large, "shard", "left").select("shard", F.explode(rings).alias("ring"), "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"shard": [], "ring": [], "fingerprint": []}, dtype=np.int64)
        for batch in batches:
            batch = pd.concat([rest, batch], ignore_index=True)
            points = batch["fingerprint"].to_numpy(np.int64)
            changed = (np.diff(batch["shard"]) != 0) | (np.diff(batch["ring"]) != 0)
            bounds = [0, *(np.flatnonzero(changed) + 1).tolist()]
            rest = batch.iloc[bounds[-1]:]
            yield linked(points, bounds)
        yield linked(rest["fingerprint"].to_numpy(np.int64), [0, len(rest)])

    def linked(points: np.ndarray, bounds: list[int]) -> pd.DataFrame:
        sources: list[int] = []
        targets: list[int] = []
        for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
            if stop - start > 1:
                found = near_links(points[start:stop], radius)
                sources += found[0]
                targets += found[1]
        return pd.DataFrame({"a": sources, "b": targets}, dtype=np.int64)

    return sharded.repartition("shard", "ring").sortWithinPartitions("shard", "ring").mapInPandas(link, "a bigint, b bigint")


def near_copy_groups(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``radius`` or fewer differing bits.

    Returns one row per input row: ``document`` (a struct of all its columns,
    so no name can clash), ``fingerprint`` (signed 64-bit), ``component_id``
    (the smallest ``doc_id`` reachable through links, itself included) and
    ``representative`` (true for one row of each group: the smallest
    ``doc_id``, one of them if it is repeated).

    Texts without a word, null ones included, have fingerprint 0 and are linked
    like any other.  Null ids come last in a group; a group of null ids alone
    has a null ``component_id``.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)

    @F.pandas_udf("bigint")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype=np.int64)

    # Stored once: later steps read the fingerprints several times, and the row
    # numbers must stay the same if a task runs again.
    path = scratch_dir(spark, "fingerprints")
    docs.select(F.struct(*docs.columns).alias("document"), fingerprint("text").alias("fingerprint"),
                F.monotonically_increasing_id().alias("row")).write.parquet(path)
    stored = spark.read.parquet(path)
    first = F.min(F.struct(F.col("document.doc_id").isNull().alias("no_id"), F.col("document.doc_id").alias("doc_id"), "row"))
    values = stored.groupBy("fingerprint").agg(first.alias("first"))
    roots = connected_components(link_fingerprints(values.select("fingerprint"), radius))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    places = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return stored.join(places, "fingerprint").select(
        "document", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("representative"))
