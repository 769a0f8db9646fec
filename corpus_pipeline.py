"""Prepare documents for training: filter, deduplicate, decontaminate, pseudonymise and tokenise.

``run(spark, folder)`` applies the stages to ``documents.parquet``.  Each stage
takes what its predecessor kept; its result is written to the shared checkpoint
folder and read again, so lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import contamination, pieces, pii, simhash, toxicity
from changeflow.llm.queries import PSEUDONYM_KEY, read_model, read_table
from changeflow.llm.texts import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from all labels, does not reject."""
    return toxicity.drop_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced, and their length brought up to date."""
    changed = pii.pseudonymise(docs, PSEUDONYM_KEY)
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as piece ids."""
    return pieces.encode_texts(docs, pieces.Encoder(read_model()), keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pseudonyms", pseudonymise),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the tokenised rest."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
