"""Jobs that are interrupted, replayed or restarted end with every row once.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordertide.operators import events, warehouse
from ordertide.plans import ingest as ingest_plans
from ordertide.plans import streams, topic
from ordertide.schemas import FACT_DDL, LANDED_DDL
from ordertide.sources import filesystem
from ordertide.streaming import jobs
from ordertide.streaming.jobs import OrderLinesJob

NOW = dt.datetime(2024, 3, 1)


def _landed(spark, *paths):
    rows = [(p, "m", 1, 2, 3.0, "NEW", i, "Lamp", 1, 3.0, 3.0, NOW, NOW, NOW) for p in paths for i in range(2)]
    return spark.createDataFrame(rows, LANDED_DDL)


def _count(wh):
    return wh.fact().count(), wh.ledger().count()


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, work_dir):
    messages = spark.read.parquet(f"{data_root}/sf0.001/cdc_messages.parquet")
    messages.repartition(3).write.parquet(f"{work_dir}/cdc_messages.parquet")
    messages.write.parquet(f"{work_dir}/cdc_messages_old.parquet")
    expected = topic.fact_lines(spark, work_dir).count()
    assert expected and streams.stream_order_lines(spark, work_dir).count() == expected


def test_a_replayed_load_batch_changes_nothing(spark, work_dir):
    wh = warehouse.new_warehouse(spark, work_dir)
    landed = _landed(spark, "a.parquet", "b.parquet")
    assert wh.load(landed, "one").count() == wh.load(landed, "one").count() == 4
    assert _count(wh) == (4, 2)


def test_a_load_broken_off_before_its_ledger_rows_is_done_again(spark, work_dir, monkeypatch):
    wh = warehouse.new_warehouse(spark, work_dir)
    write = wh.write_batch

    def only_facts(df, table, load_batch):
        if table == wh.ledger_table:
            raise RuntimeError("stopped")
        write(df, table, load_batch)

    monkeypatch.setattr(wh, "write_batch", only_facts)
    with pytest.raises(RuntimeError):
        wh.load(_landed(spark, "a.parquet"))
    monkeypatch.setattr(wh, "write_batch", write)
    wh.load(_landed(spark, "a.parquet", "b.parquet"))
    assert _count(wh) == (4, 2)


def test_another_catalog_on_the_same_files_sees_earlier_loads(spark, work_dir):
    warehouse.Warehouse(spark, work_dir, "first_catalog").load(_landed(spark, "a.parquet"))
    again = warehouse.Warehouse(spark, work_dir, "second_catalog")
    again.load(_landed(spark, "a.parquet", "b.parquet"))
    assert _count(again) == (4, 2)


def test_staging_keeps_files_of_one_name_apart(spark, work_dir):
    ledger = spark.createDataFrame([], "file_path string")
    landed = _landed(spark, "/x/a.parquet", "/y/a.parquet", "/y/b.parquet")
    staged = warehouse.stage_pending(landed, ledger, f"{work_dir}/one").collect()
    assert sorted((r["file_path"], r["staged_name"], r["rows"]) for r in staged) == [
        ("/x/a.parquet", "orders/x/a.parquet", 2), ("/y/a.parquet", "orders/y/a.parquet", 2), ("/y/b.parquet", "orders/b.parquet", 2)]
    assert warehouse.stage_pending(landed, landed, f"{work_dir}/two").count() == 0


def test_a_batch_stopped_while_files_are_moved_lands_every_row_once(spark, work_dir, monkeypatch):
    job = OrderLinesJob(work_dir)
    rows = _landed(spark, *"abcdefgh").drop("file_path")
    move, moved = filesystem.move, []

    def once(*args):
        if moved:
            raise OSError("stopped")
        moved.append(move(*args))

    monkeypatch.setattr(filesystem, "move", once)
    with pytest.raises(OSError):
        job._write_batch(rows.repartition(4), 0)
    monkeypatch.setattr(filesystem, "move", move)
    job._write_batch(rows.repartition(2), 0)
    job._write_batch(rows.repartition(3), 0)
    assert job.lines(spark).count() == 16


def test_changes_of_stored_orders_are_made_up_for(spark, work_dir, monkeypatch):
    files = spark.createDataFrame([("1.json", '{"order_id": 1}'), ("2.json", '{"order_id": 2}'), ("3.json", "{")],
                                  "file_path string, content string")
    with monkeypatch.context() as broken:
        broken.setattr(ingest_plans.ingest, "insert_changes", lambda docs: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ingest_plans.store_orders(files, work_dir)
    for _ in range(2):
        ingest_plans.store_orders(files, work_dir)
    assert [spark.read.parquet(os.path.join(work_dir, x)).count() for x in ("orders", "changes", "quarantine")] == [2, 2, 1]


@pytest.mark.parametrize("value, is_event", [
    ('{"operation": "insert"}', True), ('{"data": "text"}', True), (' {} ', True), ('{"operation": "insert"} more', False),
    ('{"operation": "insert"}{"operation": "insert"}', False), ('{}, {}', False), ("[]", False), ("", False), (None, False)])
def test_events_are_exactly_one_object(spark, value, is_event):
    messages = spark.createDataFrame([(value,)], "value string").select(F.col("value").cast("binary"))
    assert events.decode_events(messages).first()["is_event"] is is_event


def test_fields_of_another_json_type_are_null_and_every_item_has_a_row(spark):
    # Made-up event with wrongly typed fields.
    value = """{"operation": "insert", "document_key": 5, "data": {"_id": "a", "order_id": 1, "status": 7, "items": [
        {"product_id": 1, "product_name": 7, "quantity": 2, "price": 3}, 5, null, "text",
        {"product_id": 2.0, "product_name": "7", "quantity": 2.0, "price": "NaN"}, {"quantity": 3000000000, "price": 1e2}]}}"""
    messages = spark.createDataFrame([(0, 0, None, value)], "partition int, offset long, timestamp timestamp, value string").withColumn(
        "value", F.col("value").cast("binary"))
    rows = events.explode_items(events.insert_filter(events.flatten_orders(messages))).orderBy("item_index").collect()
    assert [(r["item"] or (None,) * 4)[:] for r in rows] == [
        (1, None, 2, 3.0), (None,) * 4, (None,) * 4, (None,) * 4, (None, "7", None, None), (None, None, None, 100.0)]
    assert {r["status"] for r in rows} == {None}
    digest = events.event_digest(messages).first()
    assert (digest["item_count"], digest["document_key"], digest["order_id"]) == (6, None, 1)


def test_a_file_that_breaks_halfway_loads_once_it_is_repaired(spark, work_dir):
    folder = os.path.join(work_dir, "landed")
    os.makedirs(folder)
    rows = spark.range(20000).select(F.sha2(F.col("id").cast("string"), 256).alias("mongodb_id"), F.col("id").alias("order_id"))
    table = rows.toArrow()

    def land(name, broken=False):
        path = os.path.join(folder, name)
        pq.write_table(table, path, row_group_size=5000)
        if broken:  # deliberately corrupted for the test: the third row group can't be decompressed
            with open(path, "r+b") as file:
                file.seek(pq.ParquetFile(path).metadata.row_group(2).column(0).data_page_offset)
                file.write(b"\xff" * 2000)

    def monitor():
        landed = spark.readStream.schema(FACT_DDL).parquet(folder).select(F.col("_metadata.file_path").alias("file_path"), "*")
        jobs.start_monitor_load(landed, wh, f"{work_dir}/job", interval=None, folder=folder).awaitTermination()
        return wh.fact().count(), wh.ledger().count()

    wh = warehouse.new_warehouse(spark, f"{work_dir}/warehouse")
    land("a.parquet")
    land("b.parquet", broken=True)
    assert monitor() == (20000, 1)
    land("b.parquet")
    land("c.parquet")
    assert monitor() == (60000, 3)
