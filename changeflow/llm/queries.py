"""Queries that apply the operators to whole document, page and benchmark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (alignment, contamination, divergence, language, packing, pieces, pii, quality, secrets,
                            simhash, toxicity, urls)
from changeflow.llm.vocabulary import tokenizer_file

#: Set a key of your own to keep pseudonyms secret.
PSEUDONYM_KEY = "example key"

URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]

HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the least doc_id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = contamination.benchmark_overlap(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials: counts of the known forms, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    known = "filter(spans, s -> s.kind != 'random')"
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(F.expr(joined.format(known)), 256).alias("base_sha256"),
                        F.expr(joined.format("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by linked pseudonyms."""
    return pii.pseudonymise(read_table(spark, folder, "documents"), PSEUDONYM_KEY)


def _for_learning(df: DataFrame) -> DataFrame:
    """The rows that models may learn from; the others are held out to measure them."""
    return df.where(f"NOT ({HELD_OUT})")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents that name theirs."""
    documents = read_table(spark, folder, "documents")
    model = language.learn_languages(_for_learning(documents))
    found = language.predict_language(documents, model, keep=["doc_id"])
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learned from two thirds of the labels."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.learn_toxicity(documents, _for_learning(read_table(spark, folder, "labels")))
    found = toxicity.score_toxicity(documents, model, keep=["doc_id"])
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
                        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or pieces.default_model(), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document under unigram scores."""
    return pieces.count_tokens(read_table(spark, folder, "documents"), read_model(), keep=["doc_id"])


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as piece ids, with a tenth of the merges left out at random."""
    return pieces.encode_texts(read_table(spark, folder, "documents"), pieces.Encoder(read_model()), keep=["doc_id"])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def read_byte_tokenizer(path: str | None = None) -> bytes:
    """A byte-level tokenizer's JSON file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or tokenizer_file("byte_bpe_50k.json"), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual its token pairs are."""
    found = alignment.align_tokens(read_table(spark, folder, "documents"), read_byte_tokenizer(), read_model(),
                                   keep=["doc_id"], digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of a document goes in training sequences of 1024 tokens."""
    found = packing.pack_documents(read_table(spark, folder, "documents"), read_byte_tokenizer(), keep=["doc_id"])
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set them apart."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))
