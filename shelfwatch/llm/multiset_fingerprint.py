"""Order-independent document fingerprints that can be updated paragraph by paragraph.

Every paragraph is hashed to a wide vector and a document's fingerprint is
the sum of its paragraphs' vectors, so their order does not matter and one
paragraph can be added or taken out without the others.  The vector has two
parts: 256 lanes of +1 or -1, summed modulo 2**32, whose scalar product
estimates how many paragraphs two documents share; and four lanes of random
64-bit numbers, summed modulo 2**64, which tell different documents apart.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.workers import prepare_workers

SIGNS = 256
_SIGN_BYTES = 4 * SIGNS
# A paragraph (line) is the sum of its parts: sentences, cut every 40 characters.
# Short texts and texts of one long line then have enough parts to compare.
_PART_ENDS = re.compile(r"\n|(?<=[.!?]) ")
_PART_CHARS = 40


def _parts(text: str) -> list[str]:
    sentences = (part for piece in _PART_ENDS.split(text) if (part := piece.strip()))
    return [sentence[at:at + _PART_CHARS] for sentence in sentences for at in range(0, len(sentence), _PART_CHARS)]


def _vectors(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.frombuffer(b"".join(hashlib.blake2b(part.encode()).digest() for part in parts), "u1").reshape(-1, 64)
    signs = 2 * np.unpackbits(hashes[:, :32], axis=1).sum(axis=0, dtype=np.int64) - len(parts)
    return signs, np.ascontiguousarray(hashes[:, 32:]).view("<u8").sum(axis=0, dtype=np.uint64)


def change(fingerprint: bytes, paragraphs: str, sign: int = 1) -> bytes:
    """Add one or more paragraphs, a line each, to a fingerprint (``sign`` 1) or take them out (-1)."""
    parts = _parts(paragraphs)
    signs = np.frombuffer(fingerprint[:_SIGN_BYTES], "<i4").astype(np.int64)
    wide = np.frombuffer(fingerprint[_SIGN_BYTES:], "<u8")
    for at in range(0, len(parts), 20_000):
        more_signs, more_wide = _vectors(parts[at:at + 20_000])
        signs = signs + sign * more_signs
        wide = wide + more_wide if sign > 0 else wide - more_wide
    return signs.astype("<i4").tobytes() + wide.tobytes()


EMPTY = bytes(_SIGN_BYTES + 32)


@lru_cache(maxsize=4)
def fingerprint(text: str) -> bytes:
    """The fingerprint of a text's paragraphs; blank ones do not count."""
    return change(EMPTY, text)


def likeness(a: bytes, b: bytes) -> float:
    """Estimated share of common paragraphs (cosine), from 0 to 1; exactly 1 for equal fingerprints."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(one[:_SIGN_BYTES], "<i4").astype(np.float64) for one in (a, b))
    return float(np.clip(x @ y / max(np.sqrt((x @ x) * (y @ y)), 1), 0, 1))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: each row with the text that follows in ascending ``doc_id`` order.

    The last row is followed by the first.  Null ids come first and repeated
    ids are ordered by text; null texts count as empty.  Rows are dealt into
    ranges of ids, and the first row of each range is also sent to the one
    before, so no task sorts the whole table.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.col("doc_id").cast("double")).approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)
    bucketizer = Bucketizer(splits=[-np.inf, *(sorted(set(cuts)) or [0.0]), np.inf], inputCol="id", outputCol="range", handleInvalid="keep")
    dealt = bucketizer.transform(docs.withColumn("id", F.col("doc_id").cast("double"))).select(
        "doc_id", "text", F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("range").cast("int")).alias("range"))
    firsts = sorted(dealt.groupBy("range").agg(F.min("doc_id")).collect())
    before = [(firsts[k - 1][0], row[1]) for k, row in enumerate(firsts)]
    guests = F.broadcast(spark.createDataFrame(before, "range int, first bigint"))
    visiting = dealt.drop("range").join(guests, F.col("doc_id").eqNullSafe(F.col("first"))).select("doc_id", "text", "range", F.lit(True).alias("guest"))
    order = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return dealt.withColumn("guest", F.lit(False)).unionByName(visiting).withColumn(
        "next_text", F.lead("text").over(order)).where("not guest").select("doc_id", "text", "next_text")


def compare_texts(pairs: DataFrame) -> DataFrame:
    """Fingerprint ``text``, ``edited`` and ``next_text`` of every row and compare the first with the others.

    Returns ``document`` (all input columns), ``fingerprint``,
    ``edited_fingerprint`` (binary), ``near_edited`` and ``near_next``.  Null
    texts count as empty; two empty texts are alike.  An empty table gives no rows.
    """
    prepare_workers(pairs.sparkSession)

    @F.pandas_udf("fingerprint binary, edited_fingerprint binary, near_edited double, near_next double")
    def compare(texts: pd.Series, edits: pd.Series, following: pd.Series) -> pd.DataFrame:
        rows = []
        for text, edited, after in zip(texts, edits, following, strict=True):
            own, other = fingerprint(text or ""), fingerprint(edited or "")
            rows.append((own, other, likeness(own, other), likeness(own, fingerprint(after or ""))))
        return pd.DataFrame(rows, columns=["fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return pairs.select(F.struct(*pairs.columns).alias("document"), compare("text", "edited", "next_text").alias("found")).select("document", "found.*")
