"""Find license notices by diagonal voting over word pairs."""

from __future__ import annotations

import re
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that count wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Opening sentences of public license notices, found even with a few words changed.
# The words in brackets tell a license from its variants and must stand as they are.
NOTICES = {
    "apache-name": "licensed under the [apache license version 2 0]",
    "apache-notice": "licensed under the [apache license version 2 0] the license you may not use this file except in compliance with the license",
    "bsd-notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "cc-notice": "this work [is licensed] under a [creative commons attribution 4 0] international license",
    "gpl-notice": "this work [is licensed] under the [gnu general public license version 3]",
    "mit-name": "released under the [mit license]",
    "mit-notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
}
# Share of a notice's word pairs that must be found, and how far apart their
# diagonals may lie (words inserted or left out).
COVERAGE = 0.7
SLACK = 3
# A notice right after one of these words says the opposite.
NEGATIONS = ["not", "never"]
_END = 0
_BITS = 64  # pairs in one column of found pairs
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_words(text: Column) -> Column:
    """Words of a text: A-Z lower-cased, cut at every ASCII character that is no letter or digit."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def template_words(template: str) -> tuple[list[str], list[int]]:
    """The words of a template and the places of word pairs that lie inside [brackets]."""
    words: list[str] = []
    fixed: list[int] = []
    for k, part in enumerate(re.split(r"[\[\]]", template)):
        more = part.split()
        if k % 2:
            fixed += range(len(words), len(words) + len(more) - 1)
        words += more
    return words, fixed


def _templates(docs: DataFrame, templates: list[tuple[str, bool, list[str]]]) -> DataFrame:
    """One row per word pair of a template, keyed by the pair's hash."""
    rows = [(label, exact, at, len(words) - 1, words[at:at + 2]) for label, exact, words in templates for at in range(len(words) - 1)]
    table = docs.sparkSession.createDataFrame(rows, "label string, exact boolean, at int, pairs int, pair array<string>")
    table = table.withColumn("hash", F.xxhash64(F.col("pair")[0], F.col("pair")[1]))
    # Every document's end mark meets this row, which keeps documents without a hit.
    end = table.sparkSession.sql(f"select '' label, true exact, 0 at, 0 pairs, cast(null as array<string>) pair, {_END}L hash")
    return table.unionByName(end)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find license phrases and notices in every ``doc_id, text`` row.

    The hashes of all word pairs of all texts are joined to the positions
    where templates have them.  A pair at word p that a template has at q
    votes for diagonal p - q, the word where the template would start.  A
    phrase needs every pair on one diagonal; for a notice, neighbouring
    diagonals are merged and ``COVERAGE`` of its pairs suffices, if those in
    [brackets] are all there and no "not" stands before it.  Every hit is
    verified on the words themselves.  Notices may be whole license texts.

    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word,
    last_word`` (smallest and largest start, null without one), ``base_labels,
    labels`` (distinct, sorted, comma-joined) and ``score`` (the best
    coverage).  Null texts are empty; repeated rows each get their row; an
    empty table gives none.  The templates are broadcast: their number is
    fixed by the arguments.
    """
    marked = {label: template_words(text) for label, text in notices.items()}
    templates = [(label, True, text.split()) for text, label in phrases.items()] + [(label, False, words) for label, (words, _) in marked.items()]
    columns = range(max((len(words) - 2 for _, _, words in templates), default=0) // _BITS + 1)

    def pair(word: Column, place: Column) -> Column:
        following = F.get("words", place + 1)
        return F.struct(place.cast("bigint").alias("place"), F.xxhash64(word, following).alias("hash"), F.array(word, following).alias("words"),
                        F.coalesce(F.get("words", place - 1).isin(NEGATIONS), F.lit(False)).alias("denied"))

    words = docs.select("doc_id", F.xxhash64("text").alias("digest"), ascii_words(F.col("text")).alias("words"))
    end = F.struct(F.size("words").cast("bigint").alias("place"), F.lit(_END).cast("bigint").alias("hash"), F.lit(None).cast("array<string>").alias("words"),
                   F.lit(False).alias("denied"))
    # Each pair carries its own two words, so a row stays small however long its text is.
    pairs = words.select("doc_id", "digest", F.inline(F.concat(F.transform("words", pair), F.array(end))))
    hits = pairs.join(F.broadcast(_templates(docs, templates)), "hash").where(F.col("words").eqNullSafe(F.col("pair")))
    document = ["doc_id", "digest"]
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("at") % _BITS)
    votes = hits.groupBy(*document, "label", "exact", "pairs", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        *(F.bit_or(F.when(F.floor(F.col("at") / _BITS) == k, bit).otherwise(F.lit(0).cast("bigint"))).alias(f"found{k}") for k in columns),
        F.max(F.col("denied") & (F.col("at") == 0)).alias("denied"), F.count("*").alias("rows"))
    diagonals = Window.partitionBy(*document, "label", "exact", "pairs").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(diagonals) > F.when(F.col("exact"), 0).otherwise(SLACK), F.lit(True))
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(diagonals)).groupBy(
        *document, "label", "exact", "pairs", "run").agg(
        F.min("diagonal").alias("start"), *(F.bit_or(f"found{k}").alias(f"found{k}") for k in columns),
        F.max("denied").alias("denied"), F.max("rows").alias("rows"))
    share = reduce(add, (F.bit_count(f"found{k}") for k in columns)) / F.col("pairs")
    fixed = [(label, k, at % _BITS) for label, (_, places) in marked.items() for k in columns for at in places if at // _BITS == k]
    lacking = reduce(or_, ((F.col("label") == label) & (F.getbit(f"found{k}", F.lit(at)) == 0) for label, k, at in fixed), F.lit(False))
    verified = merged.withColumn("share", F.when(F.col("label") == "", 0.0).otherwise(share)).withColumn(
        "holds", (F.col("label") != "") & F.when(F.col("exact"), F.col("share") >= 1).otherwise(
            (F.col("share") >= COVERAGE) & ~F.col("denied") & ~lacking))
    place = F.when(F.col("holds") & F.col("exact"), F.col("start"))
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    end = F.col("label") == ""
    return verified.groupBy(*document).agg(
        F.max(F.when(end, F.col("start"))).cast("bigint").alias("n_words"), F.count(place).alias("n_base"),
        F.min(place).cast("bigint").alias("first_word"), F.max(place).cast("bigint").alias("last_word"),
        joined(F.col("holds") & F.col("exact")).alias("base_labels"), joined(F.col("holds")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("holds"), F.col("share"))), F.lit(0.0)).alias("score"),
        F.max(F.when(end, F.col("rows"))).alias("rows"),
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("digest", "rows", "copy")
