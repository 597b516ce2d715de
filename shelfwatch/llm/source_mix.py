"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.sides import small_side, stored


def source_sizes(docs: DataFrame) -> DataFrame:
    """``source, chars`` of every source, the null one included."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("double")).alias("chars"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights ``source, weight`` that lift small sources: size to the power ``exponent``."""
    return sizes.select("source", F.pow("chars", F.lit(exponent)).alias("weight"))


def poisson_tables(rates: DataFrame) -> DataFrame:
    """For each ``of, rate``: the smallest count worth listing, ``least``, and ``cumulative``, P(count <= k) from it on.

    Only counts within ten standard deviations of the rate are listed; what lies
    beyond is less than rounding.  The first one's probability comes from
    Stirling's series, the others from running sums, so the work grows with the
    root of the rate.  Sources with a rate of 0 have no row.
    """
    rate, spread, least = F.col("rate"), 10 * F.sqrt("rate") + 20, F.col("least")
    low = F.floor(rate - spread)  # the series is exact to rounding from 50 on
    listed = rates.where("rate > 0").withColumn("least", F.when(low < 50, 0).otherwise(low)).select(
        "of", "rate", "least", F.explode(F.sequence(least, F.ceil(rate + spread))).alias("k"))
    n = F.greatest(least, F.lit(1)).cast("double")
    log_factorial = n * F.ln(n) - n + F.ln(n * 2 * math.pi) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    first = F.when(least == 0, -rate).otherwise(least * F.ln(rate) - rate - log_factorial)
    up_to = Window.partitionBy("of").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log_p = F.sum(F.when(F.col("k") == least, first).otherwise(F.ln(rate) - F.ln("k"))).over(up_to)
    sums = listed.withColumn("p", F.exp(log_p)).withColumn("sum", F.sum("p").over(up_to))
    return sums.groupBy("of").agg(F.min("least").alias("least"), F.array_sort(F.collect_list("sum")).alias("cumulative"))


def replicate(docs: DataFrame, weights: DataFrame, size: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares, in shuffled order.

    ``weights (source, weight)`` gives each source's target; a source's mean
    repetition rate is its target share of ``size`` times all characters over
    its own characters.  A document's number of copies inverts the Poisson
    distribution of that mean at a number hashed from ``doc_id``, ``text`` and
    ``seed``, so it is the same in every run.  Returns ``document`` (a struct
    of all input columns) and ``copy`` (from 1); rows are dealt to partitions
    and ordered inside them by another hash, which shuffles them globally.

    Null is a source like any other; sources without a positive weight, and
    those without any character, give no rows.  Equal rows get equal counts.
    An empty table gives none.
    """
    sizes = source_sizes(docs)
    targets = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(
        sizes["source"].alias("of"), "chars", "weight").where("weight > 0 and chars > 0")
    sums = sizes.agg(F.sum("chars").alias("all_chars")).crossJoin(targets.agg(F.sum("weight").alias("all_weight")))
    rates = targets.join(F.broadcast(sums)).select(
        "of", (F.col("weight") / F.col("all_weight") * size * F.col("all_chars") / F.col("chars")).alias("rate"))
    rates = small_side(stored(poisson_tables(rates), "source-rates"))
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / float(1 << 53)
    count = F.col("least").cast("int") + F.size(F.filter("cumulative", lambda p: p <= F.col("point")))
    keyed = docs.select(F.struct(*docs.columns).alias("document"), point.alias("point"), F.col("source").alias("from"))
    copies = keyed.join(rates, F.col("from").eqNullSafe(F.col("of"))).withColumn("count", count).where("count > 0").select(
        "document", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
    place = F.xxhash64("document.doc_id", "document.text", "copy", F.lit(seed), F.lit("order"))
    return copies.withColumn("place", place).repartition("place").sortWithinPartitions("place").drop("place")
