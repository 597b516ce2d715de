"""Lattice probabilities against all segmentations written out, and the word-unigram base."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm import lattice_lm
from shelfwatch.llm.lattice_lm import DISCOUNT, PieceModel, lattice_scores, read_pieces
from shelfwatch.llm.tokens import tokenizer_file

PIECES = [b" ", b" a", b"a", b"b", b"ab", b"ba", b" ab", b"bab", "é".encode(), b"\xc3", b"\xa9", b"x"]


def all_paths(model, word):
    """(product of scores, pieces) of every segmentation."""
    if not word:
        return [(1.0, [])]
    return [(math.exp(model.log_p[k]) * p, [k, *rest]) for k, piece in enumerate(model.pieces) if word.startswith(piece)
            for p, rest in all_paths(model, word[len(piece):])]


def test_word_scores_and_expected_counts():
    model = PieceModel(PIECES)
    model.learn(np.arange(1.0, len(PIECES) + 1))
    words = [b" a", b" abab", b" babab", " aéb".encode(), b" bbbbbbab", b" abab"]
    expected = np.zeros(len(PIECES))
    for word, score in zip(words, model.word_scores(words), strict=True):
        paths = all_paths(model, word)
        total = sum(p for p, _ in paths)
        assert math.isclose(score, math.log(total), rel_tol=1e-9)
        for p, pieces in paths:
            np.add.at(expected, pieces, p / total)
    assert np.allclose(model.expected_counts(words), expected)


@pytest.mark.parametrize("stretch", [7, 16, 4096])
def test_long_words_keep_every_segmentation(monkeypatch, stretch):
    model = PieceModel(PIECES)
    model.learn(np.arange(1.0, len(PIECES) + 1))
    words = [b" " + b"abbab" * 900, b" " + b"ab" * 40, b" " + b"ba" * 40]
    monkeypatch.setattr(lattice_lm, "STRETCH", stretch)
    for word, score in zip(words, model.word_scores(words), strict=True):
        # Running sum over the last piece, in ordinary numbers scaled by what the prefix before had.
        total = [(1.0, 0.0)]
        for end in range(1, len(word) + 1):
            scale = total[-1][1]
            value = sum(math.exp(model.log_p[k]) * total[end - len(p)][0] * math.exp(total[end - len(p)][1] - scale)
                        for k, p in enumerate(model.pieces) if word[:end].endswith(p))
            total.append((1.0, scale + math.log(value)))
        assert math.isclose(score, total[-1][1], rel_tol=1e-9)


@pytest.mark.parametrize("frequent_words", [0, 3, 400_000])
def test_scores(spark, frequent_words):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["The", "ab", "ba", "été", "x"]) * rng.randrange(1, 4) for _ in range(rng.randrange(40))), i % 4 > 0, 0)
            for i in range(60)]
    rows += [(1, None, True, 0), (None, "the unseen\vword", None, 0), (2, " \n", False, 0)] + [rows[5]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean, word int")
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) + [None]
    counts = Counter(token for _, text, learn, _ in rows if learn for token in tokens(text))
    total = sum(counts.values())
    pieces = read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    found = lattice_scores(docs, pieces, rounds=1, frequent_words=frequent_words).collect()
    expected = sorted((doc_id or -1, len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)), total,
                       round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)), 6)) for doc_id, text, _, _ in rows)
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    end = math.log10(counts[None] / total)
    assert all(math.isclose(r.score, end, abs_tol=1e-9) if r.n_tokens == 1 else r.score < end for r in found)
    one = next(r for r in found if r.doc_id is None)
    assert one.score > 3 * math.log10(DISCOUNT / total) - 40


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", False)], "doc_id long, text string, learn boolean")
    assert lattice_scores(docs, PIECES + [bytes([i]) for i in range(256) if bytes([i]) not in PIECES], rounds=1).first().n_known == 0
    assert lattice_scores(docs.limit(0), PIECES, rounds=1).count() == 0
