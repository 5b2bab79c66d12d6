"""Prepares ``documents`` for training: each stage works on the rows its predecessor kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bulkops.llm.common import staged
from bulkops.llm.decontamination import drop_contaminated
from bulkops.llm.exact_dedup import drop_exact_duplicates
from bulkops.llm.language import keep_languages, train_language_model
from bulkops.llm.near_dedup import drop_near_duplicates
from bulkops.llm.pieces import encode_documents
from bulkops.llm.queries import labelled_documents, piece_model
from bulkops.sources import read_export


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language learnt from the labelled ones stay."""
    return keep_languages(spark, docs, train_language_model(spark, labelled_documents(docs)))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return drop_exact_duplicates(spark, docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return drop_near_duplicates(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of ``benchmark`` stay."""
    return drop_contaminated(spark, docs, read_export(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document as SentencePiece ids."""
    return encode_documents(spark, docs, piece_model(spark))


STAGES = [
    ("language id", language_id),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared folder and read again."""
    docs = read_export(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
