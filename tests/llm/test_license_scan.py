"""License phrases against brute force, notices with changed words."""

import re

from shelfwatch.llm.license_scan import NOTICES, PHRASES, scan_licenses


def places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(at, label) for phrase, label in PHRASES.items() for at in range(len(words))
             if words[at:at + len(phrase.split())] == phrase.split()]
    return len(words), sorted(found)


def test_phrases_equal_brute_force(spark):
    texts = ["CC-BY 4.0, cc\nby!", "General Public License general public license", "all rights", None, "", "é cc_by ß",
             "All rights reserved. " * 300 + "cc by", "cc cc by by", "rights reserved all rights reserved", "x" * 10]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "cc by", 1), (0, texts[0], 1), (0, texts[0], 1), (0, "other cc by", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    expected = []
    for doc_id, text, _ in rows:
        n, found = places(text)
        expected.append((doc_id, n, len(found), found[0][0] if found else None, found[-1][0] if found else None, ",".join(sorted({label for _, label in found}))))
    assert sorted(map(repr, expected)) == sorted(repr(tuple(r)[:6]) for r in scan_licenses(docs).collect())
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_survive_small_changes(spark):
    # Made-up documents: a notice with one word changed and one put in, and one mostly missing.
    words = NOTICES["mit-notice"].split()
    changed = " ".join(["intro"] * 5 + words[:6] + ["changed"] + words[7:12] + ["inserted"] + words[12:])
    docs = spark.createDataFrame([(1, changed), (2, " ".join(words[:8]) + " end of it"), (3, " ".join(reversed(words)))], "doc_id long, text string")
    found = {r.doc_id: (r.labels, r.n_base, r.score >= 0.7) for r in scan_licenses(docs).collect()}
    assert found == {1: ("mit-notice", 0, True), 2: ("", 0, False), 3: ("", 0, False)}


def test_variants_and_denials_are_told_apart(spark):
    expected = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-notice",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "",
        "Licensed under the Apache License, Version 2.0": "apache-name",
        "Licensed under the Apache License, Version 1.1": "",
        "This work is licensed under the GNU General Public License version 3": "gpl,gpl-notice",
        "This program is licensed under the GNU General Public License version 3": "gpl,gpl-notice",
        "This work is not licensed under the GNU General Public License version 3": "gpl",
        "This work is licensed under the GNU Lesser General Public License version 3": "gpl",
        "This work is licensed under the GNU Affero General Public License version 3": "gpl",
        "It is released under the MIT license": "mit-name",
        "It is not released under the MIT license": "",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).collect()
    assert [r.labels for r in sorted(found, key=lambda r: r.doc_id)] == list(expected.values())


def test_whole_license_texts(spark):
    # A made-up license of 300 words, whole, with a word in 50 changed, with its fixed word changed, and its first half.
    words = [f"w{k}" for k in range(300)]
    template = " ".join([*words[:200], "[" + words[200], words[201] + "]", *words[202:]])
    texts = [words, [word if k % 50 else "changed" for k, word in enumerate(words, 1)], [*words[:201], "other", *words[202:]], words[:150]]
    docs = spark.createDataFrame([(k, " ".join(["intro", *text])) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.labels, round(r.score, 2)) for r in scan_licenses(docs, notices={"own": template}).collect()}
    assert found == {0: ("own", 1.0), 1: ("own", 0.96), 2: ("", 0.0), 3: ("", 0.0)}
