"""Spark queries against reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ordertide.operators import incidents
from ordertide.operators import logs as log_ops
from ordertide.plans import capture, lines, logs, streams, topic
from tests.compare import assert_same, duckdb_rows

CASES = [
    (lines.orders_by_user, lines.ORDERS_BY_USER_SQL, ["order_lines"]),
    (lines.fact_row_count, lines.FACT_ROW_COUNT_SQL, ["order_lines"]),
    (lines.spend_ranking, lines.SPEND_RANKING_SQL, ["order_lines"]),
    (lines.top_users, lines.TOP_USERS_SQL, ["order_lines"]),
    (lines.sample_orders, lines.SAMPLE_ORDERS_SQL, ["order_lines"]),
    (lines.replayed_lines, lines.REPLAYED_LINES_SQL, ["order_lines"]),
    (lines.amount_mismatch, lines.AMOUNT_MISMATCH_SQL, ["order_lines"]),
    (lines.product_name_variants, lines.PRODUCT_NAME_VARIANTS_SQL, ["order_lines"]),
    (lines.batch_stats, lines.BATCH_STATS_SQL, ["order_lines"]),
    (lines.new_file_scan, lines.NEW_FILE_SCAN_SQL, ["order_lines"]),
    (lines.pending_files, lines.PENDING_FILES_SQL, ["order_lines", "load_ledger"]),
    (lines.rows_per_file, lines.ROWS_PER_FILE_SQL, ["order_lines", "load_ledger"]),
    (lines.load_report, lines.LOAD_REPORT_SQL, ["order_lines", "load_ledger"]),
    (lines.ledger_reconcile, lines.LEDGER_RECONCILE_SQL, ["order_lines", "load_ledger"]),
    (capture.change_feed_source, capture.CHANGE_FEED_SOURCE_SQL, ["change_records"]),
    (capture.operation_filter, capture.OPERATION_FILTER_SQL, ["change_records"]),
    (capture.change_operation_counts, capture.CHANGE_OPERATION_COUNTS_SQL, ["change_records"]),
    (topic.topic_source, topic.TOPIC_SOURCE_SQL, ["cdc_messages"]),
    (topic.event_dedup, topic.EVENT_DEDUP_SQL, ["cdc_messages"]),
    (topic.explode_items, topic.EXPLODE_ITEMS_SQL, ["cdc_messages"]),
    (topic.event_digest, topic.EVENT_DIGEST_SQL, ["cdc_messages"]),
    (topic.operation_counts, topic.OPERATION_COUNTS_SQL, ["cdc_messages"]),
    (topic.updated_field_counts, topic.UPDATED_FIELD_COUNTS_SQL, ["cdc_messages"]),
    (topic.malformed_events, topic.MALFORMED_EVENTS_SQL, ["cdc_messages"]),
    (topic.progress_counters, topic.PROGRESS_COUNTERS_SQL, ["cdc_messages", "order_lines"]),
    (lines.batch_preview, lines.BATCH_PREVIEW_SQL, ["order_lines"]),
    (lines.warehouse_load, lines.WAREHOUSE_LOAD_SQL, ["order_lines", "load_ledger"]),
    (lines.warehouse_backfill, lines.WAREHOUSE_BACKFILL_SQL, ["order_lines", "load_ledger"]),
    (lines.staged_export, lines.STAGED_EXPORT_SQL, ["order_lines", "load_ledger"]),
    (capture.delete_payload, capture.DELETE_PAYLOAD_SQL, ["change_records"]),
    (topic.order_lines_quarantine_report, topic.QUARANTINE_REPORT_SQL, ["cdc_messages"]),
    (lines.bought_together, lines.BOUGHT_TOGETHER_SQL, ["order_lines"]),
    (lines.warehouse_rebuild, lines.WAREHOUSE_REBUILD_SQL, ["order_lines"]),
    (lines.order_lookup, lines.ORDER_LOOKUP_SQL, ["order_lines"]),
    (lines.warehouse_connector, lines.WAREHOUSE_LOAD_SQL, ["order_lines", "load_ledger"]),
    (lines.user_cohorts, lines.USER_COHORTS_SQL, ["order_lines"]),
    (logs.log_triage, log_ops.LOG_TRIAGE_SQL, ["service_logs"]),
    (logs.log_report, log_ops.LOG_REPORT_SQL, ["service_logs"]),
    (logs.log_incidents, incidents.LOG_INCIDENTS_SQL, ["service_logs"]),
    (logs.service_rule_match, log_ops.SERVICE_RULE_MATCH_SQL, ["service_logs"]),
]


STREAM_CASES = [
    (streams.stream_user_totals, topic.STREAM_USER_TOTALS_SQL, ["cdc_messages"]),
    (streams.warehouse_monitor_load, lines.WAREHOUSE_LOAD_SQL, ["order_lines", "load_ledger"]),
]
CASES = CASES + STREAM_CASES


@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, query, sql, tables):
    actual = query(spark, data_dir).collect()
    expected = duckdb_rows(data_dir, tables, sql)
    assert_same(actual, expected)


def test_ordered_results_keep_their_order(spark, data_dir):
    actual = [r["user_id"] for r in lines.orders_by_user(spark, data_dir).collect()]
    expected = [r[0] for r in duckdb_rows(data_dir, ["order_lines"], lines.ORDERS_BY_USER_SQL)]
    assert actual == expected


def test_heavy_user_with_a_third_of_the_rows(spark, data_root, work_dir):
    from pyspark.sql import functions as F

    # Test input derived from the landed lines: every third row is moved to one user.
    lines_ = spark.read.parquet(f"{data_root}/sf0.01/order_lines.parquet")
    heavy = lines_.withColumn("user_id", F.when(F.abs(F.xxhash64("mongodb_id", "product_id", "file_path")) % 3 == 0,
                                                F.lit(42).cast("bigint")).otherwise(F.col("user_id")))
    heavy.write.parquet(f"{work_dir}/order_lines.parquet")
    share = heavy.where("user_id = 42").count() / heavy.count()
    assert 0.3 < share < 0.4
    for query, sql in [(lines.orders_by_user, lines.ORDERS_BY_USER_SQL),
                       (lines.spend_ranking, lines.SPEND_RANKING_SQL),
                       (lines.top_users, lines.TOP_USERS_SQL)]:
        assert_same(query(spark, work_dir).collect(), duckdb_rows(work_dir, ["order_lines"], sql))


def test_daily_spend_matches_reference_sql(spark, data_dir):
    assert_same(lines.daily_spend(spark, data_dir).collect(),
                duckdb_rows(data_dir, ["order_lines"], lines.DAILY_SPEND_SQL))


def test_status_transitions_match_reference_sql(spark, data_dir):
    assert_same(topic.status_transitions(spark, data_dir).collect(),
                duckdb_rows(data_dir, ["cdc_messages"], topic.STATUS_TRANSITIONS_SQL))
