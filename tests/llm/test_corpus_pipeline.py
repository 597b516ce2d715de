"""The pipeline's stages on small tables; the texts and addresses are made up for the tests."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the cat sat on the mat and looked at the moon while rain fell over the quiet town",
         "de": "der Hund schlief unter dem Tisch und träumte von der Wiese während es draußen schneite"}


def text(lang, k):
    words = WORDS[lang].split()
    return " ".join(words[(k * 7 + j * (k % 5 + 1)) % len(words)] + ("s" * (k % 3 == j % 4)) for j in range(60))


@pytest.fixture(scope="module")
def rows():
    made = [(k, text(lang, k), lang, "web" if k % 4 else None, 0) for k in range(60) for lang in [("en", "de")[k % 2]]]
    return made + [(100, "12 34", None, "web", 0), (101, None, None, None, None), (102, "", "en", "web", 0)]


def test_language_stage_keeps_what_it_cannot_judge(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = {r["doc_id"]: r for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert {100, 101, 102} <= set(found) and len(found) >= 60
    assert all(found[k]["lang"] == lang for k, _, lang, _, _ in rows[:60] if k in found)
    unlabelled = docs.selectExpr("doc_id", "text", "string(null) AS lang", "source", "n_chars")
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, unlabelled.collect()))


def test_copies_go_and_addresses_are_masked(spark, rows):
    copies = [(200 + k, rows[3][1], "de", "web", 0) for k in range(5)]
    docs = spark.createDataFrame([*rows[:10], *copies], DOCUMENTS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sum(r["text"] == rows[3][1] for r in kept) == 1 and {r["text"] for r in kept} <= {r[1] for r in rows}
    letter = spark.createDataFrame([(1, "Write to zoe@mail.example today.", "en", "web", 0)], DOCUMENTS)
    masked = corpus_pipeline.mask_personal_data(spark, letter, "").first()
    assert "zoe@" not in masked["text"] and masked["text"].startswith("Write to ") and masked["n_chars"] == len(masked["text"])


def test_all_stages(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    windows = {}
    for piece in pieces:
        windows.setdefault(piece["sequence_id"], []).append((piece["offset"], piece["length"]))
    for held in windows.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))] and sum(n for _, n in held) <= 1024
    assert {p["doc_id"] for p in pieces} <= {r[0] for r in rows}
