"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sides import stored
from shelfwatch.llm.workers import prepare_workers

ORDER = 4
DISCOUNT = 0.75
FEW_TEXTS = 20
# A text is rejected if its cross-entropy lies this many standard deviations
# above what held-back texts of its language have.  Neighbouring symbols are
# not independent, so the variance of a short text counts four times.
REJECT_AT = 10.0
_SPACE = np.uint32(ord(" "))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, accepted boolean"


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text, every stretch of non-letters one space; empty without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le"), "<u4")
    letter = _is_letter()[points]
    if not letter.any():
        return np.empty(0, "<u4")
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    end = np.full(int(letter[-1]), _SPACE)
    return np.concatenate([np.full(ORDER - 1, _SPACE), np.where(letter, points, _SPACE)[kept], end])


def gram_hashes(symbols: np.ndarray, order: int) -> np.ndarray:
    """Rolling hash of every ``order`` neighbouring symbols along the last axis."""
    windows = symbols.shape[-1] - order + 1
    hashes = np.zeros((*symbols.shape[:-1], windows), np.uint64)
    for k in range(order):
        hashes = (hashes + symbols[..., k:k + windows] + np.uint64(1)) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


class HashIndex:
    """Places of hashes in a sorted array, found from where their leading bits start in it."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(len(hashes).bit_length() + 1, 1)
        self.hashes, self.shift = hashes, np.uint64(64 - bits)
        starts = np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.starts = np.minimum(starts, len(hashes) - 1).astype(np.int32)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted hash, and whether it is there."""
        at = self.starts[wanted >> self.shift]
        held = self.hashes[at]
        seen = held == wanted
        behind = np.flatnonzero(held < wanted)
        while len(behind):
            behind = behind[at[behind] < len(self.hashes) - 1]
            at[behind] += 1
            held = self.hashes[at[behind]]
            seen[behind] = held == wanted[behind]
            behind = behind[held < wanted[behind]]
        return at, seen


@dataclass
class LanguageModels:
    """Models of all languages over shared sorted hash arrays, one column a language.

    ``grams[n]`` holds the sorted hashes of the n-grams seen in any language
    and ``log_p[n]`` their interpolated log probabilities; ``contexts[n]`` and
    ``log_backoff[n]`` the weight a context leaves to the next shorter order.
    """

    languages: list[str]
    grams: dict[int, np.ndarray]
    log_p: dict[int, np.ndarray]
    contexts: dict[int, np.ndarray]
    log_backoff: dict[int, np.ndarray]
    usual: np.ndarray | None = None  # by language: mean, variance between texts, variance a symbol
    indexes: dict[int, tuple[HashIndex, HashIndex]] = field(default_factory=dict)

    def symbol_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Log probability of each symbol from the ``ORDER``-th on, by language."""
        hashes = gram_hashes(symbols, ORDER)
        rest = np.arange(len(hashes))
        for order in range(ORDER, 0, -1):
            at, seen = self.indexes[order][0].find(hashes)
            if order == ORDER:  # nearly all of a usual text
                scores = self.log_p[order][at]
                scores[~seen] = 0
            else:
                scores[rest[seen]] += self.log_p[order][at[seen]]
            rest = rest[~seen]
            if not len(rest):
                return scores
            shorter = symbols[rest[:, None] + np.arange(ORDER - order, ORDER)]
            hashes = gram_hashes(shorter[:, :-1], order - 1)[:, 0]
            at, seen = self.indexes[order][1].find(hashes)
            scores[rest[seen]] += self.log_backoff[order][at[seen]]
            hashes = gram_hashes(shorter[:, 1:], order - 1)[:, 0]
        scores[rest] += np.log(np.float32(1 / (len(self.grams[1]) + 1)))
        return scores

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The columns of ``PREDICTION_SCHEMA`` for a batch of texts."""
        rows = []
        for text in texts:
            symbols = letters(text)
            if not len(symbols):
                rows.append(("und", 0.0, None, False))
                continue
            # Whole texts, a stretch at a time so that memory stays bounded.
            n = len(symbols) - ORDER + 1
            entropy = -sum(self.symbol_scores(symbols[at:at + 200_000 + ORDER - 1]).sum(axis=0, dtype=np.float64)
                           for at in range(0, n, 200_000)) / n
            best = int(np.argmin(entropy))
            accepted = True
            if self.usual is not None:
                mean, between, within = self.usual[best]
                accepted = entropy[best] <= mean + REJECT_AT * np.sqrt(between + 4 * within / n)
            score = 1 / np.exp((entropy[best] - entropy) * min(n, 50)).sum()
            rows.append((self.languages[best], float(score), float(entropy[best]), bool(accepted)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "cross_entropy", "accepted"])


def estimate(languages: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Kneser-Ney models from the distinct ``ORDER``-grams (rows of code points) and their counts by language."""
    counted = {ORDER: (grams, counts)}
    for order in range(ORDER - 1, 0, -1):
        # A shorter gram counts the different symbols seen before it, not its occurrences.
        longer, seen = counted[order + 1]
        shorter, of = np.unique(longer[:, 1:], axis=0, return_inverse=True)
        types = np.zeros((len(shorter), len(languages)))
        np.add.at(types, of.ravel(), seen > 0)
        counted[order] = shorter, types
    models = LanguageModels(languages, {}, {}, {}, {})
    lower = np.full((1, len(languages)), 1 / (len(counted[1][0]) + 1))
    below = np.zeros(1, np.uint64)
    for order in range(1, ORDER + 1):
        rows, seen = counted[order]
        contexts, of = np.unique(rows[:, :-1], axis=0, return_inverse=True) if order > 1 else (rows[:1, :0], np.zeros(len(rows), int))
        totals, types = np.zeros((2, len(contexts), len(languages)))
        np.add.at(totals, of.ravel(), seen)
        np.add.at(types, of.ravel(), seen > 0)
        backoff = np.where(totals > 0, DISCOUNT * types / np.maximum(totals, 1), 1)
        shorter = lower[np.searchsorted(below, gram_hashes(rows[:, 1:], order - 1)[:, 0])] if order > 1 else lower
        p = np.maximum(seen - DISCOUNT, 0) / np.maximum(totals, 1)[of.ravel()] + backoff[of.ravel()] * shorter
        hashes = gram_hashes(rows, order)[:, 0]
        by_hash = np.argsort(hashes)
        models.grams[order], models.log_p[order] = hashes[by_hash], np.log(p[by_hash]).astype(np.float32)
        hashes = gram_hashes(contexts, order - 1)[:, 0]
        by_context = np.argsort(hashes)
        models.contexts[order] = hashes[by_context]
        models.log_backoff[order] = np.log(backoff[by_context]).astype(np.float32)
        models.indexes[order] = HashIndex(models.grams[order]), HashIndex(models.contexts[order])
        below, lower = models.grams[order], p[by_hash]
    return models


def fit_languages(labelled: DataFrame, texts_per_language: int = 1500) -> LanguageModels | None:
    """Fit models of every non-null ``lang`` value from ``doc_id, text, lang``.

    About ``texts_per_language`` texts of each language, chosen by a hash of
    their id, bound the size of the models.  A quarter of them is held back
    to learn which cross-entropy is usual, for rejection; nothing of languages
    with under ``FEW_TEXTS`` texts, unless no language has more, and never all
    texts of a language.  None without any labelled letter.
    """
    spark = labelled.sparkSession
    prepare_workers(spark)
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    labelled = labelled.withColumn("share", F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.lit(1 << 30)) / (1 << 30))
    # Code points that this Java does not know may be letters of newer alphabets.
    sizes = stored(labelled.where(F.col("text").rlike(r"[\p{L}\p{Cn}]")).groupBy("lang").agg(
        F.count("*").alias("count"), F.min("share").alias("first")), "language-sizes")
    few = min(FEW_TEXTS, sizes.agg(F.max("count")).first()[0] or 0)
    chosen = F.when(F.col("count") < texts_per_language, F.col("share")).otherwise(F.col("share") * F.col("count") / texts_per_language)
    sample = labelled.join(F.broadcast(sizes), "lang").where(chosen < 1).withColumn(
        "held_back", (chosen >= 0.75) & (F.col("count") >= few) & (F.col("share") > F.col("first")))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Some texts at a time: finding distinct rows takes several times their memory.
        for batch in (batch[at:at + 200] for batch in batches for at in range(0, len(batch), 200)):
            for lang, texts in batch.groupby("lang")["text"]:
                windows = [np.lib.stride_tricks.sliding_window_view(symbols, ORDER) for symbols in map(letters, texts) if len(symbols)]
                if windows:
                    grams, counts = np.unique(np.concatenate(windows), axis=0, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": [gram.tobytes() for gram in grams], "seen": counts})

    table = sample.where("not held_back").select("lang", "text").mapInPandas(count, "lang string, gram binary, seen bigint").groupBy(
        "lang", "gram").agg(F.sum("seen").alias("seen")).toPandas()
    if table.empty:
        return None
    languages = sorted(table["lang"].unique())
    distinct, gram_of = np.unique(table["gram"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(distinct), len(languages)))
    counts[gram_of, np.searchsorted(languages, table["lang"].to_numpy(str))] = table["seen"]
    models = estimate(languages, np.frombuffer(b"".join(distinct), "<u4").reshape(-1, ORDER), counts)

    shared = spark.sparkContext.broadcast(models)

    def calibrate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                symbols = letters(text)
                if len(symbols) > 100 and lang in languages:
                    scores = -shared.value.symbol_scores(symbols)[:, languages.index(lang)].astype(np.float64)
                    yield pd.DataFrame({"lang": [lang], "mean": [scores.mean()], "spread": [scores.var()]})

    usual = sample.where("held_back").select("lang", "text").mapInPandas(calibrate, "lang string, mean double, spread double").groupBy(
        "lang").agg(F.mean("mean"), F.coalesce(F.var_samp("mean"), F.lit(0.0)), F.mean("spread")).collect()
    known = {row[0]: row[1:] for row in usual}
    if known:  # a language without held-back texts borrows the widest limits
        widest = np.array(list(known.values())).max(axis=0)
        models.usual = np.array([known.get(lang, widest) for lang in languages])
    return models


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """Predict the language of every ``text``: ``document`` (all input columns) and ``PREDICTION_SCHEMA``.

    The language with the lowest cross-entropy per symbol wins; ``score`` is
    its share of the likelihood, ``accepted`` whether the text looks like that
    language at all.  Null texts and texts without a letter are ``und``, score
    0 and not accepted, as is everything if ``models`` is None.  Repeated rows
    each get their row; an empty table gives none.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf(PREDICTION_SCHEMA)
    def predict(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang_pred": ["und"] * len(texts), "score": 0.0, "cross_entropy": None, "accepted": False})
        return shared.value.predict(texts)

    return docs.select(F.struct(*docs.columns).alias("document"), predict("text").alias("found")).select("document", "found.*")
