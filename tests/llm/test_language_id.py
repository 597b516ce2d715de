"""Language identification: held-out accuracy, rejection and a brute-force Kneser-Ney check."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwatch.llm.language_id import DISCOUNT, ORDER, estimate, fit_languages, identify_languages, letters

SYLLABLES = {"aa": ["tha", "ing", "er", "on"], "bb": ["eau", "oi", "que", "tion"], "cc": ["ung", "sch", "er", "ö"]}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, lang, 60), lang, "x") for i in range(240) for lang in [rng.choice(list(SYLLABLES))]]
    rows += [(None, None, "aa", "x"), (1, "no language", None, "x"), (2, "", "bb", "x")]
    return fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, share string"))


def test_held_out_texts_and_rejection(spark, models):
    rng = random.Random(4)
    rows = [(i, made_up(rng, lang, 40), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    odd = [(None, None, "und"), (1, "12 .. 3", "und"), (2, "", "und"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang_pred string")
    found = identify_languages(docs, models).collect()
    assert len(found) == len(rows) + len(odd)
    assert all(r.lang_pred == r.document.lang_pred and r.accepted == (r.lang_pred != "und") and 0 <= r.score <= 1 for r in found)
    foreign = spark.createDataFrame([("漢字仮名交じり文" * 30,), ("zqxj kvwz " * 30,)], "text string")
    assert not any(r.accepted for r in identify_languages(foreign, models).collect())
    assert identify_languages(docs.limit(0), models).count() == 0


def test_languages_with_one_text_are_learned(spark):
    rng = random.Random(6)
    rare = [f"r{i}" for i in range(12)]
    rows = [(i, made_up(rng, "aa", 60), lang) for i, lang in enumerate(rare + ["aa"] * 40)]
    for table in (rows, rows[:12]):
        models = fit_languages(spark.createDataFrame(table, "doc_id long, text string, lang string"))
        assert models.languages == sorted({lang for *_, lang in table})


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert fit_languages(docs) is None
    assert identify_languages(docs, None).first().lang_pred == "und"


def test_probabilities_equal_brute_force():
    text = "abracadabra abba cab"
    windows = [letters(text)[i:i + ORDER] for i in range(len(letters(text)) - ORDER + 1)]
    seen = Counter(map(tuple, windows))
    models = estimate(["x"], np.array(list(seen), "<u4"), np.array([[n] for n in seen.values()], float))
    counts = {ORDER: seen}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def p(gram):
        if not gram:
            return 1 / (len(counts[1]) + 1)
        same = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        if not same:
            return p(gram[1:])
        return (max(counts[len(gram)][gram] - DISCOUNT, 0) + DISCOUNT * len(same) * p(gram[1:])) / sum(same)

    symbols = letters("abba zebra cad")
    expected = [np.log(p(tuple(symbols[i:i + ORDER]))) for i in range(len(symbols) - ORDER + 1)]
    assert np.allclose(models.symbol_scores(symbols)[:, 0], expected, atol=1e-4)
    alphabet = [*counts[1], (ord("?"),)]
    assert abs(sum(p((*symbols[:ORDER - 1].tolist(), c[0])) for c in alphabet) - 1) < 1e-9
