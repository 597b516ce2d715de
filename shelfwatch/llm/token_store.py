"""Token-id store: ids as compressed byte planes with a chunk index.

A store is a Parquet table with one row per token file.  A file holds the ids
of consecutive documents, cut into chunks of a fixed number of ids.  The four
bytes of every id in a chunk are transposed into four planes (all lowest
bytes, then all second bytes, ...), each compressed with zstandard: the upper
planes are nearly constant and shrink to almost nothing.  The file's chunk
index gives the compressed size of every plane, so that any chunk can be
read alone.

| column | meaning |
|---|---|
| part, file | order of the files: ascending document id over (part, file) |
| doc_ids, doc_tokens | the file's documents and their numbers of ids, in order |
| chunk_ids | ids in a chunk (the last one may hold fewer) |
| plane_sizes | chunk index: compressed sizes, four a chunk |
| planes | the planes one after another |
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.tokens import encoder_for, share_tokenizer, total
from shelfwatch.llm.workers import prepare_workers

STORE_SCHEMA = ("part int, file int, doc_ids array<bigint>, doc_tokens array<bigint>, "
                "chunk_ids int, plane_sizes array<int>, planes binary")
READ_SCHEMA = "part int, file int, doc_id bigint, start_in_file bigint, n_tokens bigint, ids binary"


def pack_planes(ids: np.ndarray, chunk_ids: int) -> tuple[list[int], bytes]:
    """Compress ids chunk by chunk as byte planes; returns the chunk index and the planes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    planes = [compress(plane.tobytes())
              for at in range(0, len(ids), chunk_ids)
              for plane in np.ascontiguousarray(ids[at:at + chunk_ids], "<u4").view("u1").reshape(-1, 4).T]
    return [len(plane) for plane in planes], b"".join(planes)


def unpack_chunk(planes: bytes, sizes: list[int], starts: list[int], chunk: int) -> np.ndarray:
    """One chunk's ids, read through the chunk index."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(expand(planes[starts[k]:starts[k] + sizes[k]]), "u1")
            for k in range(4 * chunk, 4 * chunk + 4)]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel()


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      chunk_ids: int = 65_536, file_ids: int = 1_000_000) -> None:
    """Encode ``doc_id, text`` and write the ids, each document closed by ``end_id``.

    Documents are stored in ascending ``doc_id`` order (null first, repeated
    ids side by side); a null or empty text stores its end id alone.  A file
    takes documents until it holds ``file_ids`` ids, so a task keeps one file
    in memory.  An empty table gives an empty store.  Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = share_tokenizer(spark, tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = encoder_for(definition.value), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        pieces: list[bytes] = []
        held = 0

        def row() -> pd.DataFrame:
            sizes, planes = pack_planes(np.frombuffer(b"".join(pieces), "<u4"), chunk_ids)
            return pd.DataFrame([[part, number, doc_ids, [len(p) // 4 for p in pieces], chunk_ids, sizes, planes]],
                                columns=["part", "file", "doc_ids", "doc_tokens", "chunk_ids", "plane_sizes", "planes"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].array, encoder.encode_all(batch["text"]), strict=True):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                pieces.append(ids + end)
                held += len(pieces[-1]) // 4
                if held >= file_ids:
                    yield row()
                    doc_ids, pieces, held, number = [], [], 0, number + 1
        if pieces:
            yield row()

    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(write, STORE_SCHEMA).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before it in the store and
    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    store = spark.read.schema(STORE_SCHEMA).parquet(path)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                sizes = [int(size) for size in file.plane_sizes]
                starts = total(sizes)
                ids = b"".join(unpack_chunk(file.planes, sizes, starts, chunk).tobytes() for chunk in range(len(sizes) // 4))
                first = total([int(n) for n in file.doc_tokens])
                yield pd.DataFrame({
                    "part": file.part, "file": file.file,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in file.doc_ids], "Int64"),
                    "start_in_file": first, "n_tokens": file.doc_tokens,
                    "ids": [ids[4 * at:4 * (at + int(n))] for at, n in zip(first, file.doc_tokens, strict=True)]})

    # Files before this one: first within its part, then the parts before it
    # (one row for each task that wrote, so the second window stays small).
    files = store.select("part", "file", F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("held"))
    in_part = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("held").alias("held")).select(
        "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("part_start"))
    starts = files.select("part", "file", F.coalesce(F.sum("held").over(in_part), F.lit(0)).alias("file_start")).join(parts, "part")
    # One file a batch, so a worker never holds more than one in memory.
    return store.mapInPandas(read, READ_SCHEMA).join(starts, ["part", "file"]).select(
        "doc_id", (F.col("part_start") + F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")
