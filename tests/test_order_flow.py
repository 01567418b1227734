"""Order history, landed-file compaction, warehouse rebuild and the traced flow."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from ordertide.operators.order_history import versions
from ordertide.operators.warehouse import new_warehouse
from ordertide.plans import capture, flow, lines
from ordertide.plans.ingest import order_append, order_files_to_lines
from ordertide.plans.streams import change_feed_connector
from ordertide.schemas import FACT_COLUMNS
from ordertide.sources.change_feed import read_change_feed
from ordertide.sources.tables import read_table
from tests.compare import assert_same, duckdb_rows


def test_versions_of_made_up_records():
    records = [("a", 1, "t1", "update", None, '{"x": 9}', []),  # before its insert: nothing
               ("a", 2, "t2", "insert", '{"x": 1, "y": [1]}', None, []),
               ("a", 3, "t3", "update", None, '{"y.0": 5}', ["x"]),
               ("a", 4, "t4", "update", None, "{}", []),
               ("a", 5, "t5", "delete", None, None, []),
               ("a", 6, "t6", "delete", None, None, []),
               ("a", 7, "t7", "replace", "{}", None, []),
               ("b", 1, "t8", "insert", "{}", None, [])]
    got = [(t, k, v, o, json.loads(d), a, b) for t, k, v, o, d, a, b in versions(records)]
    assert got == [("t2", "a", 1, "insert", {"x": 1, "y": [1]}, 2, 3), ("t3", "a", 2, "update", {"y": [5]}, 3, 4),
                   ("t4", "a", 3, "update", {"y": [5]}, 4, 5), ("t7", "a", 4, "replace", {}, 7, None),
                   ("t8", "b", 1, "insert", {}, 1, None)]
    assert list(versions([])) == []


def test_open_versions_are_the_current_state(spark, data_dir):
    history = capture.order_history(spark, data_dir)
    current = {r["document_key"]: json.loads(r["document"]) for r in history.where("valid_to IS NULL").collect()}
    state = {r["document_key"]: json.loads(r["document"]) for r in capture.order_current_state(spark, data_dir).collect()}
    assert current == state
    numbered = history.groupBy("document_key").agg(F.max("version").alias("last"), F.count("*").alias("n"))
    assert numbered.where("last <> n").isEmpty()


def test_compaction_keeps_rows_and_load_state(spark, data_dir):
    merged = lines.landed_file_compaction(spark, data_dir)
    expected = duckdb_rows(data_dir, ["order_lines", "load_ledger"], f"""
        SELECT {", ".join(FACT_COLUMNS)}, file_path IN (SELECT file_path FROM load_ledger) AS loaded
        FROM order_lines WHERE suffix(file_path, '.parquet')""")
    assert_same(merged.drop("file_path").collect(), expected)
    files = merged.groupBy("file_path").agg(F.countDistinct("loaded").alias("states")).collect()
    assert all(r["states"] == 1 and r["file_path"].endswith(".parquet") for r in files)
    assert len(files) <= read_table(spark, data_dir, "order_lines").select("file_path").distinct().count()


def test_rebuild_replaces_earlier_loads_and_leaves_nothing_pending(spark, data_dir, work_dir):
    landed = read_table(spark, data_dir, "order_lines")
    warehouse = new_warehouse(spark, work_dir)
    warehouse.load(landed)
    first = warehouse.rebuild(landed).collect()
    assert_same(warehouse.rebuild(landed).collect(), first)
    assert_same(warehouse.fact().collect(), first)
    assert warehouse.load(landed).isEmpty()
    files = landed.where(F.col("file_path").endswith(".parquet")).groupBy("file_path").count()
    assert_same(warehouse.ledger().select("file_path", "row_count").collect(), files.collect())


def test_every_order_passes_every_hop_once(spark, data_dir):
    rows = flow.order_flow_trace(spark, data_dir).collect()
    assert rows and all(r["stored"] == r["published"] > 0 and r["landed"] == r["loaded"] for r in rows)
    items = Counter(r["mongodb_id"] for r in order_files_to_lines(spark, data_dir).collect())
    ids = {r["file_path"]: r["_id"] for r in order_append(spark, data_dir).collect()}
    assert {r["file_path"]: r["landed"] for r in rows} == {path: items[key] for path, key in ids.items()}


def test_change_feed_streams_from_text_and_from_parquet(spark, data_dir, work_dir):
    records = read_table(spark, data_dir, "change_records")
    (records.write.option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(f"{work_dir}/json"))
    records.write.parquet(f"{work_dir}/parquet")
    expected = capture.change_feed_source(spark, data_dir).collect()
    for source in ("json", "parquet"):
        assert_same(change_feed_connector(spark, read_change_feed(spark, source, {"path": f"{work_dir}/{source}"})).collect(),
                    expected)
