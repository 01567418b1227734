"""Golden results for two small sample orders, and edge cases built row by row."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from ordertide.operators import events, facts, ingest
from ordertide.sources.topic import read_topic
from ordertide.streaming import jobs
from tests.compare import assert_same

# Two made-up order files: the shape of the documented samples (no _id, no timestamps).
SAMPLE_ORDERS = [
    {"order_id": 7001, "user_id": 31, "amount": 84.50, "status": "PAID",
     "items": [{"product_id": 910, "product_name": "Garden Hose", "quantity": 3, "price": 12.50},
               {"product_id": 911, "product_name": "Brass Nozzle", "quantity": 1, "price": 8.25}]},
    {"order_id": 7002, "user_id": 77, "amount": 60.00, "status": "OPEN",
     "items": [{"product_id": 910, "product_name": "Garden Hose", "quantity": 2, "price": 12.50},
               {"product_id": 940, "product_name": "Watering Can", "quantity": 4, "price": 20.25}]},
]
NOW = dt.datetime(2024, 2, 1)


def _files(spark):
    rows = [(f"/drop/order-{i + 1}.json", json.dumps(o, indent=2)) for i, o in enumerate(SAMPLE_ORDERS)]
    return spark.createDataFrame(rows, "file_path string, content string")


def test_sample_orders_give_expected_lines_summary_and_stats(spark):
    lines = ingest.order_files_to_lines(_files(spark), F.lit(NOW).cast("timestamp"))
    got = sorted((r["order_id"], r["product_id"], r["quantity"], r["price"], round(r["line_total"], 2))
                 for r in lines.collect())
    assert got == [(7001, 910, 3, 12.5, 37.5), (7001, 911, 1, 8.25, 8.25),
                   (7002, 910, 2, 12.5, 25.0), (7002, 940, 4, 20.25, 81.0)]
    summary = [(r["user_id"], r["total_orders"], round(r["total_amount"], 2), r["total_items"])
               for r in facts.user_summary(lines).collect()]
    assert summary == [(77, 1, 106.0, 6), (31, 1, 45.75, 4)]
    stats = facts.batch_stats(lines).first()
    assert (stats["row_count"], stats["order_count"], stats["product_count"]) == (4, 2, 3)
    assert stats["total_amount"] == 151.75 and stats["avg_amount"] == 37.9375
    # The header amount is never corrected and never summed.
    mismatch = facts.amount_mismatch(lines.withColumn("file_path", F.lit("f.parquet"))).collect()
    assert sorted(round(r["difference"], 2) for r in mismatch) == [-46.0, 38.75]


def test_ties_on_spend_order_by_user_id(spark):
    rows = [("a", 1, 9, 5.0), ("b", 2, 3, 5.0), ("c", 3, None, 5.0), ("d", 4, 7, 1.0)]
    fact = (spark.createDataFrame(rows, "mongodb_id string, order_id bigint, user_id bigint, line_total double")
            .withColumn("quantity", F.lit(1)).withColumn("created_at", F.lit(NOW).cast("timestamp")))
    assert [r["user_id"] for r in facts.user_summary(fact).collect()] == [3, 9, None, 7]
    assert [(r["position"], r["user_id"]) for r in facts.spend_ranking(fact).collect()] == [
        (1, 3), (2, 9), (3, None), (4, 7)]


def _message(offset, body):
    value = body if isinstance(body, bytes) else json.dumps(body).encode()
    return (None, value, "orders-cdc", 0, offset, dt.datetime(2024, 1, 1, 0, 0, offset % 60), 0)


def test_empty_micro_batch_writes_no_file_and_no_stats(spark, work_dir):
    source = os.path.join(work_dir, "topic")
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, " \
             "timestampType int"
    # Made-up messages: the first file has one insert, the second only an update and junk.
    insert = {"operation": "insert", "timestamp": "2024-01-01T00:00:00", "document_key": "a",
              "data": {"_id": "a", "order_id": 1, "user_id": 2, "items": [{"product_id": 3, "quantity": 1,
                                                                           "price": 2.0}]}}
    update = {"operation": "update", "timestamp": "2024-01-01T00:00:01", "document_key": "a",
              "updated_fields": {"status": "PAID"}, "removed_fields": []}
    staged = os.path.join(work_dir, "staged")
    spark.createDataFrame([_message(0, insert)], schema).coalesce(1).write.parquet(f"{staged}/f1")
    spark.createDataFrame([_message(1, update), _message(2, b"{truncated")], schema).coalesce(1).write.parquet(
        f"{staged}/f2")
    os.makedirs(source)
    job = jobs.OrderLinesJob(os.path.join(work_dir, "job"))
    for part in ("f1", "f2"):
        for name in os.listdir(f"{staged}/{part}"):
            if name.endswith(".parquet"):
                os.link(f"{staged}/{part}/{name}", f"{source}/{part}-{name}")
        job.run(spark, read_topic(spark, folder=source, streaming=True))
    landed_files = [f for f in os.listdir(job.lines_dir) if f.endswith(".parquet")]
    assert len(landed_files) == 1
    assert job.lines(spark).count() == 1
    assert job.stats(spark).count() == 1
    assert job.quarantine(spark).count() == 1


def test_identical_items_and_wrong_types_keep_rows(spark):
    # Made-up topic message with identical items and wrongly typed fields.
    body = {"operation": "insert", "timestamp": "2024-01-01T00:00:00", "document_key": "x",
            "data": {"_id": "x", "order_id": 3000000000, "user_id": "7", "amount": "12",
                     "items": [{"product_id": 1, "quantity": 2, "price": 1.5},
                               {"product_id": 1, "quantity": 2, "price": 1.5},
                               {"product_id": 2, "quantity": "2", "price": 5},
                               {"product_id": 3, "quantity": 2.0, "price": "5.5"}],
                     "created_at": "junk", "updated_at": "2024-01-01 10:00:00+01:00"}}
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, " \
             "timestampType int"
    rows = events.fact_lines(spark.createDataFrame([_message(0, body)], schema)).collect()
    assert len(rows) == 4
    assert {r["order_id"] for r in rows} == {3000000000}
    assert {r["user_id"] for r in rows} == {None} and {r["amount"] for r in rows} == {None}
    assert sorted((r["product_id"], r["quantity"], r["price"], r["line_total"]) for r in rows) == [
        (1, 2, 1.5, 3.0), (1, 2, 1.5, 3.0), (2, None, 5.0, None), (3, None, None, None)]
    assert {r["created_at"] for r in rows} == {None}
    assert {r["updated_at"] for r in rows} == {dt.datetime(2024, 1, 1, 9, 0)}
    assert_same([(r["mongodb_id"],) for r in rows], [("x",)] * 4)


def test_ingest_changes_feed_capture_unchanged(spark, work_dir):
    """Order files stored by ingest raise insert changes whose fact rows equal the direct job."""
    from ordertide.operators import capture
    from ordertide.plans.ingest import store_orders

    now = F.lit(NOW).cast("timestamp")
    files = _files(spark)
    store_orders(files, work_dir, now)
    changes = spark.read.parquet(f"{work_dir}/changes")
    assert changes.count() == 2
    via_capture = capture.change_feed_to_lines(changes, now)
    direct = ingest.order_files_to_lines(files, now)
    assert_same(via_capture.collect(), direct.collect())
    # A second run on the same files stores nothing new.
    store_orders(files, work_dir, now)
    assert spark.read.parquet(f"{work_dir}/orders").count() == 2
    assert spark.read.parquet(f"{work_dir}/changes").count() == 2


def test_empty_and_null_messages_are_malformed(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, " \
             "timestampType int"
    # Made-up messages: an empty value, a null tombstone, plain text and a JSON array.
    rows = [_message(0, b""), (None, None, "orders-cdc", 0, 1, NOW, 0), _message(2, b"hello"),
            _message(3, b"[1, 2]"), _message(4, {"operation": "insert"})]
    got = {r["offset"]: r["raw_value"] for r in events.malformed_events(spark.createDataFrame(rows, schema)).collect()}
    assert got == {0: "", 1: None, 2: "hello", 3: "[1, 2]"}


def test_ingest_changes_feed_capture_on_the_tables(spark, data_dir, work_dir):
    from ordertide.operators import capture
    from ordertide.plans.ingest import store_orders
    from ordertide.sources.tables import read_table

    now = F.lit(NOW).cast("timestamp")
    files = read_table(spark, data_dir, "order_files")
    store_orders(files, work_dir, now)
    via_capture = capture.change_feed_to_lines(spark.read.parquet(f"{work_dir}/changes"), now)
    assert_same(via_capture.collect(), ingest.order_files_to_lines(files, now).collect())
    quarantined = {r["file_path"] for r in spark.read.parquet(f"{work_dir}/quarantine").collect()}
    assert quarantined == {r["file_path"] for r in ingest.rejected_order_files(files).collect()}
