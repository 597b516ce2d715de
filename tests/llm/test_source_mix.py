"""Poisson replication: exact inversion, target shares and repeatable results."""

import math

from pyspark.sql import functions as F

from shelfwatch.llm.source_mix import poisson_tables, replicate, source_sizes, tempered_weights


def test_tables_equal_the_distribution(spark):
    rates = [0.0, 0.01, 1.0, 7.5, 142.0, 900.0, 1_000_000.0]
    table = spark.createDataFrame([(str(r), r) for r in rates], "of string, rate double")
    found = {float(row["of"]): row for row in poisson_tables(table).collect()}
    assert sorted(found) == rates[1:]
    for rate, row in found.items():
        total = 0.0
        for k, value in enumerate(row["cumulative"], row["least"]):
            total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
            assert abs(value - total) < 1e-8
        assert total > 1 - 1e-8
    assert len(found[1_000_000.0]["cumulative"]) < 21_000


def test_a_tiny_source_beside_a_huge_one(spark):
    docs = spark.createDataFrame([(0, "x", "tiny"), (1, "y" * 2_000_000, "huge")], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("tiny", 1.0), ("huge", 1.0)], "source string, weight double")
    copies = replicate(docs, weights).where("document.source = 'tiny'").count()
    assert abs(copies - 1_000_000) < 6_000


def corpus(spark):
    return spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.lpad("id", 6, "0")).alias("text"),
        F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 30 > 0, "middle").alias("source"), F.lit(1).alias("copy"))


def test_sources_reach_their_shares(spark):
    docs = corpus(spark)
    weights = spark.createDataFrame([("large", 1.0), ("middle", 2.0), (None, 1.0), ("absent", 5.0)], "source string, weight double")
    mixed = replicate(docs, weights, seed=3)
    shares = {r.source: r["count"] / 30_000 for r in mixed.select("document.source").groupBy("source").count().collect()}
    assert all(abs(shares[source] - share) < 0.02 for source, share in {"large": 0.25, "middle": 0.5, None: 0.25}.items())
    copies = mixed.groupBy("document.doc_id", "document.source").agg(F.count("*").alias("n"), F.max("copy").alias("last"))
    assert copies.where("n <> last").count() == 0
    # The rate of null sources is 7.5; a Poisson variance equals its mean.
    spread = copies.where("source is null").agg(F.mean("n"), F.var_samp("n")).first()
    assert abs(spread[0] - 7.5) < 0.4 and abs(spread[1] - 7.5) < 1.2
    first = [r.document.doc_id for r in mixed.limit(2000).collect()]
    assert first == [r.document.doc_id for r in replicate(docs, weights, seed=3).limit(2000).collect()]
    assert abs(sum(a < b for a, b in zip(first[:-1], first[1:], strict=True)) - 1000) < 100


def test_odd_tables(spark):
    rows = [(None, None, None), (1, "", "a"), (1, "x", "a"), (1, "x", "a"), (2, "y" * 10, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    counts = {}
    for r in replicate(docs, tempered_weights(source_sizes(docs)), size=50).collect():
        counts[r.document.text] = counts.get(r.document.text, 0) + 1
    assert counts["x"] % 2 == 0 and counts["y" * 10] > 0
    assert replicate(docs.limit(0), tempered_weights(source_sizes(docs.limit(0)))).count() == 0
