"""Jobs over the event topic, read from the ``cdc_messages`` table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators import events, facts
from ordertide.operators.upserts import fact_upsert_changes as merge_changes
from ordertide.operators.warehouse import new_warehouse
from ordertide.session import new_run_dir
from ordertide.sources.tables import read_table
from ordertide.sources.topic import DEFAULT_TOPIC, topic_messages


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cdc_messages")


def topic_source(spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message of the topic from the earliest offset, fields as stored."""
    return topic_messages(_messages(spark, data_dir), topic)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable change events with their typed envelope fields."""
    return events.decoded_view(_messages(spark, data_dir)).drop("value")


def malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.malformed_events(_messages(spark, data_dir))


def order_lines_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed messages counted per hour and first bytes."""
    return events.quarantine_report(_messages(spark, data_dir))


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.flatten_orders(_messages(spark, data_dir))


def insert_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.insert_filter(events.flatten_orders(_messages(spark, data_dir)))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = events.explode_items(events.insert_filter(events.flatten_orders(_messages(spark, data_dir))))
    return items.select("partition", "offset", F.col("item_index").cast("int"), "mongodb_id", "order_id",
                        "item.product_id", "item.product_name", "item.quantity", "item.price")


def fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.fact_lines(_messages(spark, data_dir))


def events_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who are the top users by spend? Fact rows from the topic, summarised per user."""
    return facts.user_summary(events.fact_lines(_messages(spark, data_dir)))


def event_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_digest(_messages(spark, data_dir))


def operation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.operation_counts(_messages(spark, data_dir))


def updated_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.updated_field_counts(_messages(spark, data_dir))


def capture_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.capture_lag_percentiles(_messages(spark, data_dir))


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.event_dedup(_messages(spark, data_dir))


def dedup_fact_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows after dropping republished events, so retries do not inflate spend."""
    return events.fact_lines(events.first_copies(_messages(spark, data_dir)))


def progress_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events captured and decoded on the topic, batches and rows landed.

    Each side is one global aggregate; the two one-row results are stacked and
    folded, so no join is needed.
    """
    decoded = events.decode_events(_messages(spark, data_dir))
    topic_side = decoded.agg(F.count(F.lit(1)).alias("events_captured"),
                             F.count_if("is_event").alias("events_decoded"))
    lines = read_table(spark, data_dir, "order_lines")
    landed_side = lines.agg(F.countDistinct("processed_at").alias("batches_processed"),
                            F.count(F.lit(1)).alias("rows_landed"))
    stacked = topic_side.unionByName(landed_side, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in
                         ["events_captured", "events_decoded", "batches_processed", "rows_landed"]])


def fact_upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current fact rows, inserts merged with their later updates and deletes, as table orders_current."""
    wh = new_warehouse(spark, new_run_dir(spark, "fact_upsert_changes"))
    return wh.publish_table("orders_current", merge_changes(_messages(spark, data_dir)))


# Reference SQL (DuckDB dialect) over a view of the cdc_messages table.
TOPIC_SOURCE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM cdc_messages
WHERE topic = 'orders-cdc'
"""

EVENT_DEDUP_SQL = """
SELECT "partition", "offset", "timestamp", copies FROM (
  SELECT "partition", "offset", "timestamp",
         count(*) OVER (PARTITION BY value) AS copies,
         row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
  FROM cdc_messages)
WHERE rn = 1
"""

# Decodable events: valid UTF-8 text of one JSON object (shared by the SQL below).
_EVENTS_CTE = """
WITH texts AS (
  SELECT "partition", "offset", "timestamp", value, try(decode(value)) AS v FROM cdc_messages
), events AS (
  SELECT * FROM texts WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
)
"""

EXPLODE_ITEMS_SQL = _EVENTS_CTE + """
, inserts AS (
  SELECT * FROM events
  WHERE json_type(v, '$.operation') = 'VARCHAR' AND json_extract_string(v, '$.operation') = 'insert'
    AND json_type(v, '$.data') = 'OBJECT' AND json_type(v, '$.data.items') = 'ARRAY'
    AND list_bool_and(list_transform(CAST(json_extract(v, '$.data.items[*]') AS VARCHAR[]),
                                     lambda x: json_type(x) IN ('OBJECT', 'NULL')))
), exploded AS (
  SELECT *, unnest(range(CAST(json_array_length(v, '$.data.items') AS BIGINT))) AS idx FROM inserts
), items AS (
  SELECT *, json_extract(v, '$.data.items[' || idx || ']') AS item FROM exploded
)
SELECT "partition", "offset", CAST(idx AS INTEGER) AS item_index,
       CASE WHEN json_type(v, '$.data._id') = 'VARCHAR' THEN json_extract_string(v, '$.data._id') END AS mongodb_id,
       CASE WHEN json_type(v, '$.data.order_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.data.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(item, '$.product_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(item, '$.product_id') AS BIGINT) END AS product_id,
       CASE WHEN json_type(item, '$.product_name') = 'VARCHAR' THEN json_extract_string(item, '$.product_name') END
         AS product_name,
       CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(item, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(item, '$.price') AS DOUBLE) END AS price
FROM items
"""

EVENT_DIGEST_SQL = _EVENTS_CTE + """
SELECT "partition", "offset",
       upper(json_extract_string(v, '$.operation')) AS operation,
       json_extract_string(v, '$.document_key') AS document_key,
       CASE WHEN json_type(v, '$.data.order_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.data.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(v, '$.data.user_id') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract_string(v, '$.data.user_id') AS BIGINT) END AS user_id,
       CASE WHEN json_type(v, '$.data.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(json_extract_string(v, '$.data.amount') AS DOUBLE) END AS amount,
       CASE WHEN json_type(v, '$.data.status') = 'VARCHAR' THEN json_extract_string(v, '$.data.status') END AS status,
       CASE WHEN json_type(v, '$.data') = 'OBJECT' AND json_type(v, '$.data.items') = 'ARRAY'
            THEN CAST(json_array_length(v, '$.data.items') AS INTEGER) END AS item_count,
       CASE WHEN json_type(v, '$.updated_fields') = 'OBJECT'
            THEN list_sort(json_keys(v, '$.updated_fields')) END AS updated_fields,
       CASE WHEN json_type(v, '$.removed_fields') = 'ARRAY'
            THEN json_extract_string(v, '$.removed_fields[*]') END AS removed_fields,
       CAST(octet_length(value) AS INTEGER) AS message_bytes
FROM events
"""

OPERATION_COUNTS_SQL = _EVENTS_CTE + """
SELECT json_extract_string(v, '$.operation') AS operation, count(*) AS events,
       count(DISTINCT json_extract_string(v, '$.document_key')) AS documents
FROM events GROUP BY 1
"""

UPDATED_FIELD_COUNTS_SQL = _EVENTS_CTE + """
, updates AS (
  SELECT "partition", "offset",
         CASE WHEN json_type(v, '$.updated_fields') = 'OBJECT' THEN json_keys(v, '$.updated_fields')
              ELSE []::VARCHAR[] END AS changed,
         CASE WHEN json_type(v, '$.removed_fields') = 'ARRAY' THEN json_extract_string(v, '$.removed_fields[*]')
              ELSE []::VARCHAR[] END AS removed
  FROM events
  WHERE json_type(v, '$.operation') = 'VARCHAR' AND json_extract_string(v, '$.operation') = 'update'
), paths AS (
  SELECT changed, removed, unnest(list_distinct(list_concat(changed, removed))) AS field FROM updates
)
SELECT field, count(*) FILTER (WHERE list_contains(changed, field)) AS updated,
       count(*) FILTER (WHERE list_contains(removed, field)) AS removed
FROM paths WHERE field IS NOT NULL GROUP BY field
"""

MALFORMED_EVENTS_SQL = """
SELECT "partition", "offset", "timestamp", try(decode(value)) AS raw_value
FROM cdc_messages
WHERE value IS NULL OR try(decode(value)) IS NULL OR NOT json_valid(try(decode(value)))
   OR json_type(try(decode(value))) <> 'OBJECT'
"""

QUARANTINE_REPORT_SQL = """
SELECT date_trunc('hour', "timestamp") AS hour, unhex(left(hex(value), 32)) AS first_bytes, count(*) AS messages,
       count(DISTINCT value) AS distinct_values, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM cdc_messages
WHERE value IS NULL OR try(decode(value)) IS NULL OR NOT json_valid(try(decode(value)))
   OR json_type(try(decode(value))) <> 'OBJECT'
GROUP BY 1, 2
"""

PROGRESS_COUNTERS_SQL = _EVENTS_CTE + """
SELECT (SELECT count(*) FROM cdc_messages) AS events_captured,
       (SELECT count(*) FROM events) AS events_decoded,
       (SELECT count(DISTINCT processed_at) FROM order_lines) AS batches_processed,
       (SELECT count(*) FROM order_lines) AS rows_landed
"""

STREAM_USER_TOTALS_SQL = _EVENTS_CTE + r"""
, inserts AS (
  SELECT * FROM events
  WHERE json_type(v, '$.operation') = 'VARCHAR' AND json_extract_string(v, '$.operation') = 'insert'
    AND json_type(v, '$.data') = 'OBJECT' AND json_type(v, '$.data.items') = 'ARRAY'
    AND list_bool_and(list_transform(CAST(json_extract(v, '$.data.items[*]') AS VARCHAR[]),
                                     lambda x: json_type(x) IN ('OBJECT', 'NULL')))
), items AS (
  SELECT v, json_extract(v, '$.data.items[' || idx || ']') AS item
  FROM (SELECT v, unnest(range(CAST(json_array_length(v, '$.data.items') AS BIGINT))) AS idx FROM inserts)
), fact AS (
  SELECT CASE WHEN json_type(v, '$.data.user_id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(v, '$.data.user_id') AS BIGINT) END AS user_id,
         CASE WHEN json_type(item, '$.quantity') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(item, '$.quantity') AS INTEGER) END AS quantity,
         CASE WHEN json_type(item, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract_string(item, '$.price') AS DOUBLE) END AS price,
         CASE WHEN json_type(v, '$.data.created_at') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(v, '$.data.created_at'),
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(v, '$.data.created_at') AS TIMESTAMPTZ) END AS created_at
  FROM items
)
SELECT user_id, count(*) AS line_count, sum(quantity * price) AS total_amount,
       CAST(sum(quantity) AS BIGINT) AS total_items, max(created_at) AS last_created_at
FROM fact GROUP BY user_id
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status changes of orders, from their insert and update events."""
    return events.status_transitions(_messages(spark, data_dir))

STATUS_TRANSITIONS_SQL = r"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn
                 FROM cdc_messages) WHERE rn = 1
), texts AS (
  SELECT "partition", "offset", try(decode(value)) AS v FROM firsts
), events AS (
  SELECT * FROM texts WHERE v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT'
), steps AS (
  SELECT json_extract_string(v, '$.document_key') AS document_key,
         CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(v, '$.timestamp'),
                                     '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
              THEN TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) END AS cap_ts,
         "partition", "offset",
         upper(trim(CASE WHEN json_extract_string(v, '$.operation') = 'insert'
                         THEN CASE WHEN json_type(v, '$.data.status') = 'VARCHAR'
                                   THEN json_extract_string(v, '$.data.status') END
                         ELSE json_extract_string(v, '$.updated_fields.status') END)) AS to_status
  FROM events
  WHERE json_type(v, '$.operation') = 'VARCHAR'
    AND (json_extract_string(v, '$.operation') = 'insert'
         OR (json_extract_string(v, '$.operation') = 'update' AND json_type(v, '$.updated_fields') = 'OBJECT'
             AND json_exists(v, '$.updated_fields.status')))
), ordered AS (
  SELECT document_key, to_status,
         lag(to_status) OVER (PARTITION BY document_key ORDER BY cap_ts, "partition", "offset") AS from_status
  FROM steps WHERE document_key IS NOT NULL AND cap_ts IS NOT NULL
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT document_key) AS documents
FROM ordered WHERE from_status IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY from_status, to_status
"""
