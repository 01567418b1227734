"""Schemas of the order documents, change records, events and tables."""

from __future__ import annotations

# An order document as parsed; ids are 64-bit so large ids survive.  Text and items are
# variants, which keep the JSON type: functions.documents turns them into columns.
ORDER_DDL = (
    "_id VARIANT, order_id BIGINT, user_id BIGINT, amount DOUBLE, status VARIANT, "
    "items ARRAY<VARIANT>, created_at VARIANT, updated_at VARIANT"
)

# A change event on the topic as parsed, with the payload of each operation.
ENVELOPE_DDL = (
    "operation VARIANT, timestamp VARIANT, database VARIANT, collection VARIANT, document_key VARIANT, "
    f"data STRUCT<{ORDER_DDL}>, updated_fields MAP<STRING, STRING>, removed_fields ARRAY<STRING>"
)

# One raw record of the document store's change feed.
CHANGE_RECORD_DDL = (
    "resume_token STRING, cluster_time TIMESTAMP, operationType STRING, "
    "ns STRUCT<db: STRING, coll: STRING>, documentKey STRUCT<_id: STRING>, fullDocument STRING, "
    "updateDescription STRUCT<updatedFields: STRING, removedFields: ARRAY<STRING>>"
)

# Message fields as a topic source delivers them.
TOPIC_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

# The 13 columns of the fact table, in order.
FACT_COLUMNS = [
    "mongodb_id", "order_id", "user_id", "amount", "status",
    "product_id", "product_name", "quantity", "price", "line_total",
    "created_at", "updated_at", "processed_at",
]
FACT_DDL = (
    "mongodb_id STRING, order_id BIGINT, user_id BIGINT, amount DOUBLE, status STRING, "
    "product_id BIGINT, product_name STRING, quantity INT, price DOUBLE, line_total DOUBLE, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, processed_at TIMESTAMP"
)

# Landed order lines: the fact columns plus the file that holds the row.
LANDED_DDL = "file_path STRING, " + FACT_DDL

LEDGER_DDL = "file_path STRING, load_id STRING, row_count BIGINT, loaded_at TIMESTAMP"

SUMMARY_DDL = (
    "user_id BIGINT, total_orders BIGINT, total_amount DOUBLE, total_items BIGINT, "
    "last_order_date TIMESTAMP, computed_at TIMESTAMP"
)

SERVICE_LOG_DDL = "service STRING, logged_at TIMESTAMP, line STRING"

ORDER_FILE_DDL = "file_path STRING, modified_at TIMESTAMP, content STRING"
