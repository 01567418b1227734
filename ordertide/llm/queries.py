"""The corpus operators over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import (filter_audit, html_content, jaccard_join, language_id, language_model, metric_tree, phrase_index,
                           secret_scan, sentence_pieces, token_alignment, toxicity)
from ordertide.sources.tables import read_table


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is taken from benchmark items."""
    return phrase_index.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups: documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, tokens and hard-to-guess passwords in each document."""
    return secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, by inner product."""
    return metric_tree.nearest(read_table(spark, data_dir, "embeddings"), lambda key: key % 50 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_content.extract_text(read_table(spark, data_dir, "pages"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and whether they decode to its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_texts(documents, piece_model()).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the documents labelled as good."""
    labels = read_table(spark, data_dir, "labels")
    trusted = labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).select("doc_id").distinct()
    return language_model.judge_quality(read_table(spark, data_dir, "documents"), trusted, byte_tokenizer())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove from each source, for every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens of each document line up with its SentencePiece tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_texts(documents, byte_tokenizer(), piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
