"""Repetition measures against plain string comparison."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.repetition import repetition, repetition_report


@given(st.lists(st.sampled_from(["a", "b", "é#", "\n", "c\n", " "]), max_size=90))
@settings(max_examples=200, deadline=None)
def test_counts_equal_brute_force(parts):
    text = " ".join(parts)
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(i, i + 3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    assert repetition(text)[:6] == (len(words), sum(map(len, words)), text.count("#"), repeated, len(covered),
                                    len(words) < 50 or 2 * len(covered) > len(words))


def test_report_keeps_varied_text_only(spark):
    varied = " ".join(f"word{i}" for i in range(200))
    repeated_line = varied + ("\n" + " ".join(f"line{i}" for i in range(12))) * 20
    rows = [(1, varied, 0), (2, repeated_line, 0), (3, None, 0), (4, "", 0), (None, varied, 0), (1, varied, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    report = sorted((r.doc_id or 0, r.kept, r.base_failed) for r in repetition_report(docs).collect())
    assert report == [(0, True, False), (1, True, False), (1, True, False), (2, False, True), (3, False, True), (4, False, True)]
    assert repetition_report(docs.limit(0)).count() == 0
