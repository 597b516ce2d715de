"""Encode whole texts with a public tokenizer, inside Spark tasks."""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterator, Sequence
from hashlib import md5

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

# White space as the tokenizer's split pattern sees it (Unicode White_Space).
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_MARK = "\x1f"
_MARKS = (".", ",")
_ENCODERS: dict[bytes, UnitEncoder] = {}


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Send a tokenizer file (a few MB) to the executors, which need no copy of their own."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder_for(definition: bytes) -> UnitEncoder:
    """This worker process's encoder, kept between tasks."""
    key = md5(definition).digest()
    if key not in _ENCODERS:
        _ENCODERS[key] = UnitEncoder(definition)
    return _ENCODERS[key]


def _plain_units(text: str) -> list[str]:
    """A text cut before every blank and line end."""
    return text.replace("\n", _MARK + "\n").replace(" ", _MARK + " ").split(_MARK)


class UnitEncoder:
    """Byte-level BPE encoding that calls the tokenizer once for each distinct unit.

    The tokenizer always starts a new token where white space follows another
    character, so a text may be cut there and its units (a word with the white
    space before it) encoded apart without changing any id.  ``max_units``
    bounds the memory of the units remembered; beyond it the later half, where
    the rarer ones are, is forgotten and encoded again when met.
    """

    def __init__(self, definition: bytes, max_units: int = 250_000) -> None:
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        self.max_units = max_units
        # Bytes of text behind every id: byte-level pieces write each byte as one character.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(piece) for piece in vocabulary]
        self.ids: dict[str, bytes] = {}
        self.uneven: set[str] = set()

    def _learn(self, units: set[str]) -> None:
        # A full stop or comma after a letter is always a token of its own.
        marked = [unit for unit in units if unit[-1:] in _MARKS and unit[-2:-1].isalpha()]
        plain = {unit[:-1] for unit in marked} | {unit[-1] for unit in marked}
        if marked:
            self._learn(units.difference(marked) | plain.difference(self.ids))
            for unit in marked:
                self.ids[unit] = self.ids[unit[:-1]] + self.ids[unit[-1]]
                if unit[:-1] in self.uneven:
                    self.uneven.add(unit)
            return
        # Units of one leading blank and a word keep their ids when written one after another.
        even = [unit for unit in units if unit.startswith((" ", "\n")) and unit[1:].split() == [unit[1:]]]
        for at in range(0, len(even), 2000):
            part = even[at:at + 2000]
            ids = np.array(self.tokenizer.encode_batch_fast(["".join(part)], add_special_tokens=False)[0].ids, "<u4")
            ends = 4 * np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum([len(unit.encode()) for unit in part])) + 4
            held, start = ids.tobytes(), 0
            for unit, end in zip(part, ends.tolist(), strict=True):
                self.ids[unit] = held[start:end]
                start = end
        for unit in units.difference(even):
            self.ids[unit] = np.array(self.tokenizer.encode_batch_fast([unit], add_special_tokens=False)[0].ids, "<u4").tobytes()
            if not unit[:1].strip(" \n") or unit.split() != [unit]:
                self.uneven.add(unit)

    def _remember(self, units: set[str]) -> None:
        new = units.difference(self.ids)
        if len(self.ids) + len(new) > self.max_units:
            self.ids = dict(itertools.islice(self.ids.items(), self.max_units // 2))
            self.uneven.intersection_update(self.ids)
            new = units.difference(self.ids)
        if new:
            self._learn(new)

    def _bytes(self, units: list[str]) -> bytes:
        self._remember(set(units))
        return b"".join(map(self.ids.__getitem__, units))

    def encode_all(self, texts: Sequence[str | None], stretch: int = 1_000_000) -> Iterator[bytes]:
        """The ids of each text; units new to about ``stretch`` characters of texts are encoded together."""
        read = itertools.accumulate(len(text or "") for text in texts)
        for _, group in itertools.groupby(zip(read, texts, strict=True), lambda one: one[0] // stretch):
            near = [text for _, text in group]
            self._remember(set(itertools.chain.from_iterable(_plain_units(text) for text in near if text and _MARK not in text)))
            yield from map(self.encode, near)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null."""
        if not text:
            return b""
        if _MARK not in text:
            units = _plain_units(text)
            found = self._bytes(units)
            if self.uneven.isdisjoint(units):
                return found
        return self._bytes(_UNITS.findall(text))


def total(lengths: list[int]) -> list[int]:
    """Running totals before each element."""
    return [0, *itertools.accumulate(lengths)][:-1]
