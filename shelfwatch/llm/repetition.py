"""Quality rules from repetition: how much of a text lies in repeated n-grams and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfwatch.llm.workers import prepare_workers

# Highest share of word characters inside repeated n-grams of each length, and
# inside repeated lines, that a kept text may have.  Each lies just above the
# highest share among texts labelled as good.
NGRAM_LIMITS = {5: 0.30, 7: 0.30, 10: 0.20}
LINE_LIMIT = 0.15
SYMBOLS = "#*$%&|<>"
REPORT_SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                 "n_repeat_words bigint, base_failed boolean, kept boolean, repeated_line_share double, "
                 "repeated_ngram_shares array<double>")
_FACTOR = 0x9E3779B97F4A7C15


def repeated_words(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which words lie in an n-word window that occurs at least twice.

    Windows are compared by a rolling hash: a polynomial, modulo 2**64, in the
    64-bit hashes of their words.
    """
    covered = np.zeros(len(hashes), bool)
    windows = len(hashes) - n + 1
    if windows < 2:
        return covered
    rolled = np.zeros(windows, np.uint64)
    for k in range(n):
        rolled = rolled * np.uint64(_FACTOR) + hashes[k:k + windows]
    order = np.argsort(rolled)
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return covered
    starts = np.union1d(order[1:][same], order[:-1][same])
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def repetition(text: str | None) -> tuple:
    """The report's columns after ``doc_id`` for one text."""
    text = text or ""
    words = text.encode().split()  # bytes split at the six ASCII blanks only
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lengths = np.fromiter((len(word.decode()) for word in words), np.int64, len(words))
    chars = int(lengths.sum())
    seen: set[str] = set()
    repeated_lines = repeated_chars = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
            repeated_chars += sum(map(len, map(bytes.decode, line.encode().split())))
        elif line.strip(" \t\v\f\r"):
            seen.add(line)
    repeat_words = int(repeated_words(hashes, 3).sum())
    failed = len(words) < 50 or 100 * repeat_words > 50 * len(words)
    line_share = repeated_chars / max(chars, 1)
    shares = [float(lengths[repeated_words(hashes, n)].sum()) / max(chars, 1) for n in NGRAM_LIMITS]
    kept = not failed and line_share <= LINE_LIMIT and all(
        share <= limit for share, limit in zip(shares, NGRAM_LIMITS.values(), strict=True))
    return (len(words), chars, sum(map(text.count, SYMBOLS)), repeated_lines, repeat_words, failed, kept, line_share, shares)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Measure repetition in every ``doc_id, text`` row and decide which to keep.

    Words are runs of characters other than ASCII blanks.  ``n_repeat_words``
    counts words inside 3-word windows that occur twice or more,
    ``n_dup_lines`` lines with a word that equal an earlier line.  A text
    fails outright with fewer than 50 words or more than half of them
    repeated; ``kept`` also needs the shares of characters in repeated 5-, 7-
    and 10-grams and lines to stay within ``NGRAM_LIMITS`` and ``LINE_LIMIT``.

    A null text has no words and fails; repeated rows each get their row; an
    empty table gives no rows; other columns are not read.
    """
    prepare_workers(docs.sparkSession)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in REPORT_SCHEMA.split(", ")][1:]
        for batch in batches:
            report = pd.DataFrame([repetition(text) for text in batch["text"]], columns=names)
            report.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield report

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(measure, REPORT_SCHEMA)
