"""Prepare a table of documents for training a language model, stage by stage.

Each stage takes the documents that the one before kept and applies its own decision:
drop texts without a language, keep one of each group of near-duplicates, drop texts
taken from benchmark items, blank out secrets, and encode what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.frames import small_side, stored
from ordertide.llm.jaccard_join import jaccard_join
from ordertide.llm.language_id import UNKNOWN, identify, train
from ordertide.llm.phrase_index import contamination
from ordertide.llm.queries import piece_model
from ordertide.llm.secret_scan import redact_secrets
from ordertide.llm.sentence_pieces import encode_texts
from ordertide.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; texts are moved only if these are too many to send around."""
    ids = stored(dropped.select("doc_id").distinct(), name)
    return docs.join(small_side(ids, ids.count()), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty or without letters; fill in a missing ``lang``.

    If no document has a ``lang`` to learn from, it stays null.
    """
    models = train(docs)
    if not models:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, models).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row of each id."""
    groups = jaccard_join(docs)
    kept = _without(docs, groups.where("component_id <> doc_id"), "near_duplicates")
    repeated = stored(docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id"), "repeated_ids")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is taken from benchmark items."""
    return _without(docs, contamination(docs, read_table(spark, data_dir, "benchmark")).where("contaminated"), "contaminated")


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out keys, tokens and passwords; all documents stay."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, without its text."""
    return encode_texts(docs, piece_model()).drop("text", "n_chars")


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmarks", clean_of_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
