"""Token ids: unit-wise encoding, the byte-plane store and window packing are exact."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm.token_store import read_token_store, write_token_store
from shelfwatch.llm.tokens import UnitEncoder, encoder_for, tokenizer_file
from shelfwatch.llm.window_packing import WindowPacker, pack_documents

TEXTS = ["", None, "a", "The cat's  hat.\n\n\tIt   is   here \n", "<|endoftext|> ..\x1f. 12 34", "été ß 漢字 🙂 " * 50,
         "x" * 5000, " \n", "word, word. " * 700]


@pytest.fixture(scope="module")
def whole():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.text(st.sampled_from("ab.'s1 \n\t\r \x1f\x1cé!"), max_size=30))
@settings(max_examples=400, deadline=None)
def test_unitwise_encoding_equals_whole(whole, text):
    with open(tokenizer_file(), "rb") as file:
        encoder = encoder_for(file.read())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole(text)


def test_grouped_encoding_equals_whole(whole):
    with open(tokenizer_file(), "rb") as file:
        encoder = UnitEncoder(file.read(), max_units=20)  # forgets most units between groups
    texts = [*TEXTS, *TEXTS[::-1]]
    for stretch in (1, 3000, 1_000_000):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_all(texts, stretch)] == [whole(text) for text in texts]
    assert list(encoder.encode_all([])) == []


def documents(spark, copies=1):
    rows = [(5 * i % 9, text, "other") for i, text in enumerate(TEXTS)] * copies + [(None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_store_round_trip(spark, scratch, whole):
    docs = documents(spark, copies=2)
    write_token_store(docs, f"{scratch}/store", tokenizer_file(), end_id=2, chunk_ids=100, file_ids=900)
    rows = sorted(read_token_store(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda x: -1 if x is None else x)
    texts = {5 * i % 9: text for i, text in enumerate(TEXTS)} | {None: "no id"}
    at = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*whole(texts[row.doc_id]), 2] and (row.start, row.n_tokens) == (at, len(ids))
        at += len(ids)


def test_store_of_nothing(spark, scratch):
    write_token_store(documents(spark).limit(0), f"{scratch}/store", tokenizer_file(), end_id=2)
    assert read_token_store(spark, f"{scratch}/store").count() == 0


def check_windows(pieces, sizes, window):
    """pieces: (doc, start, length, sequence, offset); every id once, sequences without gaps."""
    by_doc, by_sequence = {}, {}
    for doc, start, length, sequence, offset in pieces:
        by_doc.setdefault(doc, []).append((start, length))
        by_sequence.setdefault(sequence, []).append((offset, length))
    for spans, limits in [(by_doc, sizes), (by_sequence, None)]:
        for key, parts in spans.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at and length > 0
                at += length
            assert at == limits[key] if limits else at <= window
    assert by_doc.keys() == sizes.keys()
    return sum(window - sum(n for _, n in parts) for parts in by_sequence.values())


@given(st.lists(st.integers(1, 16), max_size=200), st.integers(2, 40))
@settings(max_examples=150, deadline=None)
def test_packer_keeps_every_id(lengths, max_open):
    packer = WindowPacker(16, max_open)
    for i, n in enumerate(lengths):
        packer.add((i, 0, bytes(4 * n), n))
    packer.finish()
    pieces = []
    for sequence, window in enumerate(packer.closed):
        at = 0
        for doc, start, ids, _ in window:
            pieces.append((doc, start, len(ids) // 4, sequence, at))
            at += len(ids) // 4
    assert check_windows(pieces, dict(enumerate(lengths)), 16) < 16


def test_pack_documents(spark, whole):
    rows = pack_documents(documents(spark), tokenizer_file(), end_id=0, window=64).collect()
    texts = {5 * i % 9: text for i, text in enumerate(TEXTS)} | {None: "no id"}
    ids = {doc: [*whole(text), 0] for doc, text in texts.items()}
    padding = check_windows([(r.doc_id, r.start, r.length, r.sequence_id, r.offset) for r in rows], {d: len(x) for d, x in ids.items()}, 64)
    assert padding < 3 * 64
    for r in rows:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert zlib.crc32(r.ids) == zlib.crc32(piece) and r.doc_tokens == len(ids[r.doc_id])
    assert pack_documents(documents(spark).limit(0), tokenizer_file(), end_id=0).count() == 0
