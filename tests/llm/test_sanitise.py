"""Personal data against plain regular expressions; terms that reveal an entity; redaction."""

import re
import time

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwatch.llm.sanitise import MASKS, blanked, find_personal_data, personal_spans, redacted

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end(), m[0]))
    return found


# All addresses and numbers here are made up.
TEXTS = ["a@b.c_x@d.e, .q@r.s.t.u@v.w @x.y", "4111 1111-1111 1111 and 4111111111111112", "ip 001.2.3.255.7 256.1.1.1 1.2.3", None, "",
         "🙂é +49 (30) 123-4567. +1234567 +1 2", "12345678901234567890 1.2.3.4@x.yy", "a" * 5000 + "@b.c" + "-1" * 4000, "x@y", "0" * 16]


@given(st.lists(st.text(st.sampled_from("a1b@.+- 0()_\n🙂"), max_size=60), min_size=300, max_size=300))
@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow, HealthCheck.data_too_large, HealthCheck.large_base_example])
def test_spans_equal_plain_patterns(spark, texts):
    rows = [(i, text) for i, text in enumerate(TEXTS + texts)]
    found = spark.createDataFrame(rows, "id long, text string").select("text", personal_spans(F.col("text")).alias("base")).collect()
    for row in found:
        assert [tuple(span) for span in row.base or []] == plain_spans(row.text), row.text


def test_revealing_terms_and_redaction(spark):
    filler = "the of and over under then from with"
    rows = [(i, f"Number {i} {filler}\nwrite to zelda@mail.example about Hyruleans. {' '.join(['word'] * i)} the end", "x") for i in range(1, 7)]
    rows += [(i, f"{filler} another text {i} about the end", "x") for i in range(20, 400)]
    rows += [(7, "hyruleans, HYRULEANS of zelda@mail.example!", "x"), (7, "hyruleans, HYRULEANS of zelda@mail.example!", "x"), (None, None, "x"), (8, "", "x"), (9, "only Hyruleans", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    found = find_personal_data(docs)
    table = found.select("document.doc_id", "document.text", "terms", redacted(F.col("document.text"), F.concat("base", "terms")).alias("clean")).collect()
    assert len(table) == len(rows)
    by_id = {row.doc_id: row for row in table}
    assert [(s.start, s.end, s.value) for s in by_id[7].terms] == [(0, 9, "hyruleans"), (11, 20, "HYRULEANS")]
    assert by_id[7].clean == "[TERM], [TERM] of [EMAIL]!"
    assert by_id[9].clean == "only Hyruleans" and by_id[None].clean is None and by_id[8].clean == ""
    assert all(row.clean == row.text and not row.terms for row in table if (row.doc_id or 0) >= 20)
    assert find_personal_data(docs.limit(0)).count() == 0


def test_texts_with_many_addresses_take_time_by_length(spark):
    # Made-up addresses; the last text has overlapping spans of two kinds throughout.
    texts = ["".join(f"é {i}@mail.example, " for i in range(n)) for n in (255, 256, 257, 30_000)] + ["+1.2.3.4 5678 🙂 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("base", personal_spans(F.col("text")))
    began = time.monotonic()
    found = docs.select("text", "base", redacted(F.col("text"), F.col("base")).alias("clean"), blanked(F.col("text"), F.col("base")).alias("bars")).collect()
    assert time.monotonic() - began < 60
    for row in found:
        assert [tuple(span) for span in row.base] == plain_spans(row.text)
        clean, bars, at = [], list(row.text), 0
        for kind, start, end, _ in sorted(map(tuple, row.base), key=lambda span: span[1]):
            clean += [row.text[at:start], MASKS[kind] if start >= at else ""]
            bars[start:end] = "|" * (end - start)
            at = max(at, end)
        assert row.clean == "".join(clean) + row.text[at:] and row.bars == "".join(bars)


def masked_words(spark, texts):
    """The terms found in each text, lower-cased."""
    found = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {row.document.text: {span.value.lower() for span in row.terms} for row in found}


def test_copies_do_not_hide_a_term(spark):
    # The name and the address are made up.
    pages = [f"page {i} of the list, by Ganondorf at king@mail.example" for i in range(5)]
    found = masked_words(spark, pages + pages[:1] * 200 + [f"page {i} of the list, by others at home" for i in range(400)])
    assert all("ganondorf" in found[page] for page in pages)


def test_terms_far_from_the_entity_and_at_the_start(spark):
    # All names and addresses are made up.
    filler = "the of and over under then from with " * 10
    far = [f"Ganondorf {filler} page {i} king@mail.example" for i in range(4)]
    near = [f"Impa, sage@mail.example {filler} page {i}" for i in range(4)]
    found = masked_words(spark, far + near + [f"{filler} page {i}" for i in range(400)])
    assert all(found[text] == {"ganondorf"} for text in far)
    assert all(found[text] == {"impa"} for text in near)
