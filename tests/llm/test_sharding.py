"""Balanced shards against running sums in plain Python."""

import random

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.sharding import balanced_shards


def dealt(spark, rows, columns, size, order, shards):
    return balanced_shards(spark.createDataFrame(rows, columns), F.col(size), order, shards).collect()


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_rows_lie_where_their_middle_does(spark, shards):
    rng = random.Random(shards)
    rows = [(i, rng.choice([1, 5, 9, 400])) for i in rng.sample(range(10_000), 700)]
    found = {r["row"]["id"]: (r["shard"], r["slot"]) for r in dealt(spark, rows, "id int, bytes int", "bytes", ["id"], shards)}
    total, before, slots = sum(b for _, b in rows), 0, [0] * shards
    for key, size in sorted(rows):
        shard = int((before + size / 2) / total * shards)
        assert found[key] == (shard, slots[shard])
        slots[shard] += 1
        before += size
    assert len(found) == len(rows)


def test_hot_and_odd_rows(spark):
    # Clashing names, nulls in every column, equal rows and a row larger than its share.
    columns = "row int, size int, shard string, slot int, range int, id int"
    rows = [(3, 10, "x", 0, 0, 0)] * 60 + [(None, None, None, None, None, None)] * 3 + [(5, 900, "y", 1, 1, 1), (9, 10, None, 2, 2, 2)]
    found = dealt(spark, rows, columns, "size", ["row"], 4)
    assert sorted(map(str, (tuple(r["row"]) for r in found))) == sorted(map(str, rows))
    for shard in {r["shard"] for r in found}:
        held = sorted((r for r in found if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in held] == list(range(len(held)))
    assert [r["slot"] for r in found if r["row"]["row"] is None] == [0, 1, 2]
    in_order = [r["shard"] for r in sorted(found, key=lambda r: (r["row"]["row"] or 0))]
    assert in_order == sorted(in_order)


def test_no_rows_and_no_sizes(spark):
    assert dealt(spark, [], "id int, bytes int", "bytes", ["id"], 3) == []
    assert {(r["shard"], r["slot"]) for r in dealt(spark, [(1, 0), (2, None)], "id int, bytes int", "bytes", ["id"], 3)} == {(0, 0), (0, 1)}
