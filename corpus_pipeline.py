"""Turning raw documents into packed training sequences.

Each stage works on all that the one before it kept, written as Parquet and read
again, so a run can be followed and repeated from any stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.llm import jaccard, langid, packing, pii, repeats
from lodgewise.llm.stored import stored
from lodgewise.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no language (missing, or without letters) and name the language where it is not known."""
    found = docs.withColumn("_found", langid.language_of(langid.fit(docs), F.col("text")))
    kept = found.where(F.col("_found.lang") != langid.UNKNOWN)
    return kept.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard.link_similar(docs)
    return docs.join(groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one copy of every passage of 50 words or more."""
    out = repeats.remove_repeats(docs, repeats.find_repeats(docs))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and words that give it away, by its kind."""
    out = pii.redact(pii.find_personal_data(docs))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_tokens(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identify_languages),
    ("near-duplicate documents", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", remove_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
