"""Pack token sequences into fixed-size training windows by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from shelfwatch.llm.tokens import encoder_for, share_tokenizer
from shelfwatch.llm.workers import prepare_workers

PACK_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
               "sequence_id bigint, offset bigint")
# (document id, start in the document, ids as bytes, the document's number of ids)
Piece = tuple[int | None, int, bytes, int]


class WindowPacker:
    """Online packing of pieces into windows of ``size`` ids.

    ``levels[h]`` counts the open windows that hold ``h`` ids.  A piece goes to
    the fill level that leaves the smallest sum of squared counts, which keeps
    the levels varied so that later pieces find exact fits.  ``max_open``
    bounds the windows held in memory: beyond it, and at the end, the emptiest
    windows are cut up to fill the fullest, so at most one stays part-filled.
    """

    def __init__(self, size: int, max_open: int = 4096) -> None:
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size + 1)]
        self.closed: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Place one piece of 1 to ``size`` ids."""
        n = len(piece[2]) // 4
        if n == self.size:
            self.closed.append([piece])
            return
        # Level h loses a window and level h + n gains one; a full window leaves the count.
        gain = 2 * self.levels[n:] + 1
        gain[-1] = 0
        cost = gain - 2 * self.levels[:self.size + 1 - n] + 1
        cost[self.levels[:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        cost[0] = gain[0]
        level = int(np.argmin(cost))
        window = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        self._keep([*window, piece], level + n)
        if self.levels.sum() > self.max_open:
            self.consolidate()

    def _keep(self, window: list[Piece], filled: int) -> None:
        if filled == self.size:
            self.closed.append(window)
        elif filled:
            self.open[filled].append(window)
            self.levels[filled] += 1

    def consolidate(self) -> None:
        """Cut the emptiest windows into the gaps of the fullest."""
        waiting = [(level, window) for level in range(self.size) for window in self.open[level]]
        self.open = [[] for _ in range(self.size + 1)]
        self.levels[:] = 0
        spare: list[Piece] = []
        low, high = 0, len(waiting) - 1
        while low <= high:
            filled, window = waiting[high]
            high -= 1
            while filled < self.size:
                if not spare:
                    if low > high:
                        break
                    spare = waiting[low][1][::-1]
                    low += 1
                doc_id, start, ids, tokens = spare.pop()
                room = 4 * (self.size - filled)
                window = [*window, (doc_id, start, ids[:room], tokens)]
                filled += len(ids[:room]) // 4
                if ids[room:]:
                    spare.append((doc_id, start + room // 4, ids[room:], tokens))
            self._keep(window, filled)
        if spare:
            self._keep(spare[::-1], sum(len(piece[2]) for piece in spare) // 4)

    def finish(self) -> None:
        """Close what is still open."""
        self.consolidate()
        self.closed += [window for level in self.open for window in level]
        self.open = [[] for _ in range(self.size + 1)]
        self.levels[:] = 0


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 1024) -> DataFrame:
    """Encode ``doc_id, text`` and pack every id into windows of ``window`` ids.

    Each document is encoded whole and closed by ``end_id``, cut into full
    windows and one rest, and the rests are packed online.  Every task packs
    the rows it reads, without a shuffle, and leaves at most one window that
    needs padding.  Returns one row per piece: ``doc_id, start, length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset``.

    A null or empty text is its end id alone; repeated rows and null ids are
    packed like any other; an empty table gives no rows; other columns are not
    read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = encoder_for(definition.value), WindowPacker(window)
        sequence = TaskContext.get().partitionId() << 36

        def rows() -> pd.DataFrame:
            nonlocal sequence
            out = []
            for pieces in packer.closed:
                at = 0
                for doc_id, start, ids, tokens in pieces:
                    out.append((doc_id, start, len(ids) // 4, ids, tokens, sequence, at))
                    at += len(ids) // 4
                sequence += 1
            packer.closed = []
            frame = pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            return frame.astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].array, encoder.encode_all(batch["text"]), strict=True):
                ids += end
                key = None if pd.isna(doc_id) else int(doc_id)
                for at in range(0, len(ids), 4 * window):
                    packer.add((key, at // 4, ids[at:at + 4 * window], len(ids) // 4))
                if len(packer.closed) >= 500:
                    yield rows()
        packer.finish()
        yield rows()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInPandas(pack, PACK_SCHEMA)
