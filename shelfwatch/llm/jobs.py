"""Jobs over the ``documents`` table: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.language_id import fit_languages, identify_languages
from shelfwatch.llm.lattice_lm import lattice_scores, read_pieces
from shelfwatch.llm.license_scan import scan_licenses
from shelfwatch.llm.multiset_fingerprint import compare_texts, with_next_text
from shelfwatch.llm.repetition import repetition_report
from shelfwatch.llm.sanitise import PATTERNS, find_personal_data
from shelfwatch.llm.sharding import balanced_shards
from shelfwatch.llm.simhash_groups import near_copy_groups
from shelfwatch.llm.source_mix import replicate, source_sizes, tempered_weights
from shelfwatch.llm.token_store import read_token_store, write_token_store
from shelfwatch.llm.tokens import tokenizer_file
from shelfwatch.llm.whitening import fixed_point, whiten
from shelfwatch.llm.window_packing import pack_documents
from shelfwatch.session import scratch_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_store_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and digest each document's ids."""
    path = scratch_dir(spark, "token-store")
    write_token_store(documents(spark, data_dir), path, tokenizer_file(), end_id=2)
    return read_token_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into windows of 1024 ids; one row per piece with its place and digest."""
    packed = pack_documents(documents(spark, data_dir), tokenizer_file(), end_id=0, window=1024)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures of every document and whether the quality rules keep it."""
    return repetition_report(documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document id of its near-copy group."""
    groups = near_copy_groups(documents(spark, data_dir).select("doc_id", "text"), shingle=4, radius=4)
    return groups.select("document.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def held_out(modulus: int) -> Column:
    """Whether a document is kept for evaluation: its id's crc32 leaves 2; null ids are."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 2, F.lit(True))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out(4))))
    return found.select("document.doc_id", "lang_pred", "score", "cross_entropy", "accepted").withColumn("held_out", held_out(4))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(documents(spark, data_dir))


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint against those of the next document and of an edit of its own.

    The edit replaces the last half of its characters with the first ones of
    the next document.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    pairs = with_next_text(documents(spark, data_dir)).withColumn("n_chars", F.length("text").cast("bigint")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    return compare_texts(pairs).select(
        "document.doc_id", "document.n_chars", F.sha2(F.col("document.edited").cast("binary"), 256).alias("edited_sha256"),
        F.base64("fingerprint").alias("fingerprint"), F.base64("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data, and of terms that reveal it, in every document."""
    found = find_personal_data(documents(spark, data_dir).select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.expr(f"filter(base, s -> s.kind = '{kind}')")).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("document.doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "terms")).alias("spans"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents repeated by source to tempered target weights, in shuffled order.

    ``copy`` numbers a document's copies, unless the table has such a column.
    """
    docs = documents(spark, data_dir)
    return replicate(docs, tempered_weights(source_sizes(docs))).select("document.*", *([] if "copy" in docs.columns else ["copy"]))


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the subword lattice model and a word unigram base."""
    docs = documents(spark, data_dir).withColumn("learn", ~held_out(7))
    scores = lattice_scores(docs, read_pieces(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in 24 contiguous shards with nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return balanced_shards(sized, F.col("size"), ["doc_id"], 24).select(
        "row.*", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 whitened principal components, a row for each component."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", fixed_point(F.col("embedding"), scale=64, offset=1_000_000).alias("vector"))
    each = whiten(vectors, "vector", most=32).select("*", F.posexplode("whitened").alias("nth", "value"))
    return each.select("row.vec_id", (F.col("nth") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
                       F.get("explained", F.col("nth")).alias("explained"), "identity_error")
