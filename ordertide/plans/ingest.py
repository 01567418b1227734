"""Jobs over a drop folder of order files, read from the ``order_files`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import ingest
from ordertide.session import new_run_dir
from ordertide.sources import filesystem
from ordertide.sources.tables import read_table


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_files").select("file_path", "modified_at", "content")


def order_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.order_file_scan(_files(spark, data_dir))


def rejected_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.rejected_order_files(_files(spark, data_dir))


def default_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.default_timestamps(_files(spark, data_dir))


def order_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.order_files_to_lines(_files(spark, data_dir))


def store_orders(files: DataFrame, store_dir: str, now: Column | None = None) -> DataFrame:
    """Validate, default and id every file; append new documents and their insert changes.

    Layout under ``store_dir``: ``orders`` (the documents), ``changes`` (one raw
    insert change per stored document, in the change-feed layout) and
    ``quarantine`` (invalid files with their reason).  A document whose id is
    already stored is not appended again, so a rerun on the same files adds nothing.
    Returns the documents of this run: file_path, _id, document.
    """
    spark = files.sparkSession
    # The eager checkpoint evaluates the run time once: every document and change of
    # the run carries that one clock reading.
    docs = ingest.documents(files, now).checkpoint(eager=True)
    if filesystem.exists(spark, f"{store_dir}/orders"):
        stored_ids = spark.read.parquet(f"{store_dir}/orders").select("_id")
        new_docs = docs.join(stored_ids, "_id", "left_anti").checkpoint(eager=True)
    else:
        new_docs = docs
    new_docs.select("_id", "file_path", "document", F.col("run_ts").alias("stored_at")).write.mode(
        "append").parquet(f"{store_dir}/orders")
    # What a broken-off run left out is made up for: changes of all stored documents that
    # have none yet, and invalid files not yet in quarantine.
    changes = ingest.insert_changes(spark.read.parquet(f"{store_dir}/orders").withColumnRenamed("stored_at", "run_ts"))
    _append_new(changes, f"{store_dir}/changes", "documentKey")
    _append_new(ingest.rejected_order_files(files), f"{store_dir}/quarantine", "file_path")
    return docs.select("file_path", "_id", "document")


def _append_new(rows: DataFrame, folder: str, key: str) -> None:
    """Append the rows whose ``key`` the folder doesn't hold yet."""
    spark = rows.sparkSession
    if filesystem.exists(spark, f"{folder}/_SUCCESS"):
        held = spark.read.schema(rows.schema).parquet(folder).select(key)
        rows = rows.join(held, key, "left_anti").select(*rows.columns).checkpoint(eager=True)
    rows.write.mode("append").parquet(folder)


def order_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job into a new store folder; returns the documents stored."""
    return store_orders(_files(spark, data_dir), new_run_dir(spark, "order_file_ingest"))


def order_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid orders in bulk with their ids; returns id and order per file."""
    files = _files(spark, data_dir)
    store_orders(files, new_run_dir(spark, "order_append"))
    return ingest.order_ids(files)
