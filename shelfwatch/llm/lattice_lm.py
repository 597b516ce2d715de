"""Language-model scores from a subword lattice.

A text is the sequence of its words, each after one blank, and an end.  Every
way to write it with the pieces of an existing vocabulary is a path through a
lattice; the text's probability is the sum over all paths of the product of
their scores (a unigram model).  No piece crosses a blank, so the sum
factorises into one lattice per word, computed once per distinct word.

A word met in learning is also an edge of its own, from its first to its last
character.  That edge has its discounted frequency; the discounts together are
what the segmentations into pieces share.  The pieces therefore learn from
distinct words, not from their frequencies.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.sides import stored
from shelfwatch.llm.workers import prepare_workers

# Bytes of a word whose pieces are looked up at once.
STRETCH = 4096
# What a word met in learning gives up for all words that were not.
DISCOUNT = 0.75
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _slots(hashes: np.ndarray) -> np.ndarray:
    """The leading 20 bits of hashes, after one more mixing step for those of short pieces."""
    return (hashes * _MULTIPLIER >> np.uint64(44)).view(np.int64)


class PieceModel:
    """Pieces in an array of hashes, sorted and found by their slots, and the natural log probability of each."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.pieces = pieces
        self.log_p = np.append(np.full(len(pieces), -np.log(len(pieces))), -np.inf)  # the last is for no piece
        lengths = np.array([len(piece) for piece in pieces])
        self.lengths = np.unique(lengths).tolist()
        hashes = np.zeros(len(pieces), np.uint64)
        for length in self.lengths:
            numbers = np.flatnonzero(lengths == length)
            for column in np.frombuffer(b"".join(pieces[k] for k in numbers), "u1").reshape(-1, length).T:
                hashes[numbers] = hashes[numbers] * _MULTIPLIER + column + np.uint64(1)
        self.numbers = np.argsort(_slots(hashes))
        self.hashes = hashes[self.numbers]
        slots = _slots(self.hashes)
        # The first piece of every slot, and how many the fullest slot holds.
        self.first = np.full(1 << 20, -1, np.int32)
        self.first[slots[::-1]] = np.arange(len(pieces))[::-1]
        self.fullest = int(np.bincount(slots).max())

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers for an array of hashes, -1 for none."""
        found = np.full(hashes.size, -1, np.int32)
        flat = hashes.ravel()
        at = self.first[_slots(flat)]
        left = np.flatnonzero(at >= 0)
        at, wanted = at[left], flat[left]
        for _ in range(self.fullest):
            same = self.hashes[at] == wanted
            found[left[same]] = self.numbers[at[same]]
            at = np.minimum(at + 1, len(self.hashes) - 1)
        return found.reshape(hashes.shape)

    def edges(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For words of one length (columns of bytes): piece numbers by length, start and word, -1 for none."""
        found, hashes, size = {}, np.zeros(words.shape, np.uint64), len(words)
        for length in range(1, min(self.lengths[-1], size) + 1):
            hashes = hashes[:size - length + 1] * _MULTIPLIER + words[length - 1:] + np.uint64(1)
            if length in self.lengths and (numbers := self.find(hashes)).max() >= 0:
                found[length] = numbers
        return found

    def forward(self, scores: dict[int, np.ndarray], size: int, known: np.ndarray) -> np.ndarray:
        """Log probability of every prefix, summed over its segmentations: ``size + 1`` rows, the first ones ``known``."""
        total = np.full((size + 1, known.shape[1]), -np.inf)
        total[:len(known)] = known
        for end in range(len(known), size + 1):
            ways = np.array([total[end - length] + score[end - length] for length, score in scores.items() if length <= end])
            if len(ways):
                most = np.maximum(ways.max(axis=0), -1e300)  # finite, also where no path leads
                with np.errstate(divide="ignore"):
                    total[end] = most + np.log(np.exp(ways - most).sum(axis=0))
        return total

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Marginal log probability of each word.

        Long words are read in stretches; each starts from the prefixes before
        it that a piece may reach across from, so no segmentation is lost.
        """
        scores = np.zeros(len(words))
        for rows, matrix in by_length(words):
            total = np.zeros((1, len(rows)))
            for at in range(0, len(matrix), STRETCH):
                low = max(0, at - self.lengths[-1])
                part = matrix[low:at + STRETCH]
                found = {length: self.log_p[numbers] for length, numbers in self.edges(part).items()}
                total = self.forward(found, len(part), total[low - at - 1:])
            scores[rows] = total[-1]
        return scores

    def expected_counts(self, words: list[bytes]) -> np.ndarray:
        """How often each piece is expected in the words' segmentations; stretches of long words count apart."""
        counts = np.zeros(len(self.pieces) + 1)
        for matrix in (whole[at:at + STRETCH] for _, whole in by_length(words) for at in range(0, len(whole), STRETCH)):
            size, edges, start = len(matrix), self.edges(matrix), np.zeros((1, matrix.shape[1]))
            scores = {length: self.log_p[numbers] for length, numbers in edges.items()}
            before = self.forward(scores, size, start)
            after = self.forward({length: score[::-1] for length, score in scores.items()}, size, start)[::-1]
            for length, numbers in edges.items():
                share = np.exp(before[:size - length + 1] + scores[length] + after[length:] - before[-1])
                counts += np.bincount(numbers.ravel() % len(counts), share.ravel(), len(counts))
        return counts[:-1]

    def learn(self, counts: np.ndarray, prior: float = 0.01) -> None:
        """Set the probabilities from expected counts."""
        self.log_p = np.append(np.log((counts + prior) / (counts.sum() + prior * len(counts))), -np.inf)


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole words as columns of bytes, at most 5000 of one length at a time, with their row numbers."""
    rows_of: dict[int, list[int]] = {}
    for row, word in enumerate(words):
        rows_of.setdefault(len(word), []).append(row)
    for length, rows in rows_of.items():
        step = max(1, min(5000, 200_000 // length))
        for at in range(0, len(rows), step):
            part = rows[at:at + step]
            yield np.array(part), np.ascontiguousarray(np.frombuffer(b"".join([words[k] for k in part]), "u1").reshape(-1, length).T)


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file that can occur in lower-cased words: blanks at most in front, all single bytes."""
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    inner = {piece for piece in pieces if not piece[1:].split() == [] and len(piece[1:].split()[0]) == len(piece) - 1
             and piece[:1] not in b"\t\n\v\f\r" and piece == piece.lower()}
    return sorted(inner | {bytes([value]) for value in range(256)})


def blank_words(text: Column) -> Column:
    """Words between ASCII blanks, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), r"[ \t-\r]+"), "")


def _gathered(batches: Iterator[pd.DataFrame], characters: int = 500_000) -> Iterator[pd.DataFrame]:
    """Batches put together until their words have so many characters: words of one length are worked on at once."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += int(batch["word"].str.len().sum())
        if size >= characters:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _in_bytes(words: pd.Series) -> list[bytes]:
    return [b" " + word.encode() for word in words]


def fit_pieces(words: DataFrame, pieces: list[bytes], rounds: int = 3) -> PieceModel:
    """Learn piece probabilities from distinct ``word`` rows by expectation maximisation.

    Every round weights all segmentations of all words; only one sum per piece
    of the vocabulary comes back to the Spark driver.
    """
    model, context = PieceModel(pieces), words.sparkSession.sparkContext
    for _ in range(rounds):
        shared = context.broadcast(model)

        def expect(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            total = np.zeros(len(shared.value.pieces))
            for batch in _gathered(batches):
                total += shared.value.expected_counts(_in_bytes(batch["word"]))
            used = np.flatnonzero(total)
            yield pd.DataFrame({"piece": used, "expected": total[used]})

        rows = words.mapInPandas(expect, "piece int, expected double").groupBy("piece").agg(
            F.sum("expected").alias("expected")).toPandas()
        expected = np.zeros(len(pieces))
        expected[rows["piece"]] = rows["expected"]
        model.learn(expected)
    return model


def lattice_scores(docs: DataFrame, pieces: list[bytes], rounds: int = 3, frequent_words: int = 400_000) -> DataFrame:
    """Score every ``doc_id, text`` row with models learned from the rows where ``learn`` is true.

    Tokens are the words between ASCII blanks, A-Z lower-cased, and one end.
    Returns ``doc_id, learn, n_tokens, n_known`` (tokens met in learning),
    ``train_tokens``, ``base_score`` (word unigrams with add-one smoothing)
    and ``score`` (the lattice model), both log10 probabilities of the text.

    The ``frequent_words`` most frequent words at most are broadcast with their
    scores; the rest, none of them frequent, meet theirs in a shuffled join.
    Null texts are only an end; a null ``learn`` is false; repeated rows each
    get their row; an empty table gives none.
    """
    prepare_workers(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), F.hash("text").alias("digest"), "text")
    tokens = docs.select("doc_id", "learn", "digest", F.explode(blank_words(F.col("text"))).alias("word"))
    counts = stored(tokens.groupBy("word").agg(F.count("*").alias("seen"), F.count_if("learn").alias("learned")), "word-counts")
    texts = docs.where("learn").count()
    words = counts.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("learned"), F.count_if(F.col("learned") > 0).alias("distinct")).first()
    words = words.asDict()
    train_tokens, distinct = words["learned"] + texts, words["distinct"] + (texts > 0)
    shared = docs.sparkSession.sparkContext.broadcast(
        fit_pieces(counts.where("learned > 0").select("word"), pieces, rounds))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _gathered(batches):
            own = np.maximum(batch["learned"].to_numpy(float) - DISCOUNT, 0)
            shared_out = np.log(max(DISCOUNT * words["distinct"], 1)) + shared.value.word_scores(_in_bytes(batch["word"]))
            with np.errstate(divide="ignore"):
                total = np.logaddexp(np.log(own), shared_out) - np.log(max(train_tokens, 1))
            yield batch.assign(lattice=total / np.log(10))

    scored = stored(counts.mapInPandas(score, "word string, seen bigint, learned bigint, lattice double"), "word-scores")
    # Frequent words: from the highest power of 2**(1/4) down, as long as they stay within the bound.
    level = F.when(F.length("word") <= 64, F.floor(4 * F.log2("seen"))).otherwise(-1)
    levels = sorted(((r[0], r[1]) for r in scored.groupBy(level).count().collect()), reverse=True)
    kept, lowest = 0, 10_000
    for number, size in levels:
        kept += size
        if kept > frequent_words or number < 0:
            break
        lowest = number
    frequent = F.broadcast(scored.where(level >= lowest))
    rare = scored.where(level < lowest)
    smoothed = F.log10(F.col("learned") + 1) - float(np.log10(max(train_tokens + distinct + 1, 1)))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id", "learn", "digest").agg(
            F.count("*").alias("n_tokens"), F.count_if(F.col("learned") > 0).alias("n_known"),
            F.sum(smoothed).alias("base_score"), F.sum("lattice").alias("score"), F.lit(0).cast("bigint").alias("rows"))

    ends = docs.select("doc_id", "learn", "digest", F.lit(texts).alias("learned"), F.lit(float(np.log10(max(texts, 1) / max(train_tokens, 1)))).alias("lattice"))
    parts = summed(tokens.join(frequent, "word")).unionByName(
        summed(tokens.join(frequent.select("word"), "word", "left_anti").join(rare, "word"))).unionByName(
        summed(ends).withColumn("rows", F.col("n_tokens")))
    # Equal rows were added up together; each gets its part.
    rows = F.sum("rows")
    return parts.groupBy("doc_id", "learn", "digest").agg(
        *((F.sum(name) / rows).cast("bigint").alias(name) for name in ("n_tokens", "n_known")),
        *((F.sum(name) / rows).alias(name) for name in ("base_score", "score")), rows.cast("int").alias("rows"),
    ).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "learn", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score")
