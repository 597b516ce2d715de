"""Corpus pipeline: from the documents table to packed training windows.

Every stage takes the documents its predecessor kept and returns the documents
table again (the last one: pieces of packed windows).  ``run`` writes each
stage's result to the shared checkpoint folder and reads it back, so a lost
executor or a stopped stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.jobs import documents, held_out
from shelfwatch.llm.language_id import fit_languages, identify_languages
from shelfwatch.llm.sanitise import find_personal_data, redacted
from shelfwatch.llm.sides import stored
from shelfwatch.llm.simhash_groups import near_copy_groups
from shelfwatch.llm.source_mix import replicate, source_sizes, tempered_weights
from shelfwatch.llm.tokens import tokenizer_file
from shelfwatch.llm.window_packing import pack_documents


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the predicted language; texts that look like no known language go.

    What cannot be judged stays as it is: texts without a letter, and all texts
    where no document is labelled.
    """
    found = identify_languages(docs, fit_languages(docs.where(~held_out(4)))).where("accepted or lang_pred = 'und'")
    lang = F.when(F.col("accepted"), F.col("lang_pred")).otherwise(F.col("document.lang"))
    return found.select(*((lang if name == "lang" else F.col("document")[name]).alias(name) for name in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copy_groups(docs, shingle=4, radius=4).where("representative").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, by what kind of data stood there."""
    text = redacted(F.col("document.text"), F.concat("base", "terms"))
    return find_personal_data(docs).select("document", text.alias("text")).select(*(
        {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}.get(name, F.col("document")[name]).alias(name)
        for name in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents until sources have their tempered shares; shuffle them."""
    return replicate(docs, tempered_weights(source_sizes(docs))).select("document.*")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode all documents and pack them into windows of 1024 ids, a row per piece."""
    return pack_documents(docs, tokenizer_file(), end_id=0, window=1024)


STAGES = [
    ("language ID", identify_language),
    ("near-copy removal", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("window packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-').lower()}")
    return docs
