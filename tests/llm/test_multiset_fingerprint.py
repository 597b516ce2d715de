"""Multiset fingerprints: order-independent, updatable, and paired with the right next text."""

import random

from shelfwatch.llm.multiset_fingerprint import EMPTY, change, compare_texts, fingerprint, likeness, with_next_text

PARAGRAPHS = [" ".join(f"é{word}" for word in random.Random(i).choices(range(10_000), k=30)) for i in range(40)]


def test_order_and_updates():
    whole = fingerprint("\n".join(PARAGRAPHS))
    assert whole == fingerprint("\n".join(reversed(PARAGRAPHS)))
    assert whole != fingerprint("\n".join(PARAGRAPHS[1:]))
    assert change(whole, PARAGRAPHS[3], -1) == fingerprint("\n".join(PARAGRAPHS[:3] + PARAGRAPHS[4:]))
    assert change(fingerprint("\n".join(PARAGRAPHS[1:])), PARAGRAPHS[0]) == whole
    assert fingerprint("") == EMPTY and likeness(EMPTY, EMPTY) == 1 and likeness(EMPTY, whole) == 0


def test_likeness_follows_the_common_share():
    a, b, c = (fingerprint("\n".join(PARAGRAPHS[s])) for s in (slice(0, 20), slice(5, 25), slice(20, 40)))
    assert likeness(a, a) == 1
    assert abs(likeness(a, b) - 0.75) < 0.15 and likeness(a, c) < 0.25


def test_many_equal_lines():
    line, other = "the same line\n", "another line\n"
    assert likeness(fingerprint(line * 40_000), fingerprint(line * 20_000 + other * 20_000)) > 0.6


def test_next_text(spark):
    ids = [None, 5, 5, 1, 9, 7, 1000, -3, 12, 13, None]
    rows = [(doc_id, None if i == 3 else f"text {i}", "x") for i, doc_id in enumerate(ids)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string").repartition(4)
    ordered = sorted(((i, t or "") for i, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = [(*row, ordered[(k + 1) % len(ordered)][1]) for k, row in enumerate(ordered)]
    found = with_next_text(docs).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert with_next_text(docs.limit(0)).count() == 0
    assert [tuple(r) for r in with_next_text(docs.where("doc_id = 9")).collect()] == [(9, "text 4", "text 4")]


def test_compare_texts_takes_nulls(spark):
    pairs = spark.createDataFrame([(1, None, "", PARAGRAPHS[0])], "doc_id long, text string, edited string, next_text string")
    row = compare_texts(pairs).first()
    assert (row.near_edited, row.near_next, bytes(row.fingerprint)) == (1, 0, EMPTY)
