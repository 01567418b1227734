"""Jobs over the document store's change feed (``change_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import capture, order_history as history
from ordertide.session import new_run_dir
from ordertide.streaming.state_table import OrderStateTable
from ordertide.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_records")


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.operation_filter(_records(spark, data_dir))


def change_feed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.change_feed_source(_records(spark, data_dir))


def operation_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _kept(spark, data_dir)


def envelope_header(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.envelope_header(_kept(spark, data_dir))


def insert_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.insert_payload(_kept(spark, data_dir))


def update_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.update_payload(_kept(spark, data_dir))


def delete_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.delete_payload(_kept(spark, data_dir))


def normalize_document(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.normalize_document(_records(spark, data_dir))


def change_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.change_envelope(_kept(spark, data_dir))


def change_operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.change_operation_counts(_records(spark, data_dir))


def change_feed_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return capture.change_feed_to_lines(_records(spark, data_dir))


def current_state_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of the live order documents, so updates and deletes reach spend."""
    table = OrderStateTable(spark, f"{new_run_dir(spark, 'current_state_lines')}/order_state")
    table.upsert(_records(spark, data_dir))
    return capture.document_lines(table.view(), normalised=True)


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live documents folded from the change feed into a current-state table (deleted ones absent)."""
    table = OrderStateTable(spark, f"{new_run_dir(spark, 'order_current_state')}/order_state")
    table.upsert(_records(spark, data_dir))
    return table.view()


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a history table of every order version with its period of validity; returns its rows."""
    folder = f"{new_run_dir(spark, 'order_history')}/order_history"
    history.order_history(_records(spark, data_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


# Reference SQL (DuckDB dialect) over a view of the change_records table.
CHANGE_FEED_SOURCE_SQL = """
SELECT * FROM change_records WHERE ns.db = 'etl_db' AND ns.coll = 'orders'
"""

OPERATION_FILTER_SQL = """
SELECT * FROM change_records
WHERE ns.db = 'etl_db' AND ns.coll = 'orders' AND operationType IN ('insert', 'update', 'delete')
"""

CHANGE_OPERATION_COUNTS_SQL = """
SELECT ns.db AS db, ns.coll AS coll, operationType AS operation_type, count(*) AS records,
       count(DISTINCT documentKey._id) AS documents,
       coalesce(ns.db = 'etl_db' AND ns.coll = 'orders' AND operationType IN ('insert', 'update', 'delete'),
                false) AS kept
FROM change_records GROUP BY ALL
"""

DELETE_PAYLOAD_SQL = r"""
SELECT resume_token,
       CASE WHEN regexp_full_match(documentKey._id, '\s*\{\s*"\$oid"\s*:\s*"([^"\\]*)"\s*\}\s*')
            THEN regexp_extract(documentKey._id, '"\$oid"\s*:\s*"([^"\\]*)"', 1)
            WHEN json_valid('[' || documentKey._id || ']')
             AND json_type('[' || documentKey._id || ']', '$[0]') = 'VARCHAR'
            THEN json_extract_string('[' || documentKey._id || ']', '$[0]')
            ELSE documentKey._id END AS document_key,
       true AS has_null_data
FROM change_records
WHERE ns.db = 'etl_db' AND ns.coll = 'orders' AND operationType = 'delete'
"""
