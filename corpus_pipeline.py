"""Cleaning a document corpus for language-model training, in five stages.

Toxic documents go, one of each group of near-duplicates stays, documents that hold benchmark
questions go, secrets are blacked out, and what is left is packed into training sequences.  Each
stage's result is stored before the next one reads it, so a lost stage is all that runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebound.llm.decontamination import drop_contaminated
from rebound.llm.packing import pack_documents
from rebound.llm.secret_scan import redact_secrets
from rebound.llm.simhash import drop_near_duplicates
from rebound.llm.storage import materialise, read_table
from rebound.llm.tokens import vocabulary
from rebound.llm.toxicity import drop_toxic


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the classifier doesn't call toxic."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without benchmark questions."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Black out secrets; every document stays."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences; one row per piece."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a corpus folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, folder), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, folder)
