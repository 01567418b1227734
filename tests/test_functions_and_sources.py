"""Column functions on made-up values, and the folder sources on files written by the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ordertide.functions.money import money_text
from ordertide.functions.timestamps import parse_utc_timestamp, plain_datetime_text
from ordertide.operators import events, ingest
from ordertide.operators.capture import document_key_text
from ordertide.operators.warehouse import new_warehouse, pending_files
from ordertide.schemas import FACT_COLUMNS
from ordertide.sources.folders import list_files, read_landed_folder, read_order_folder
from ordertide.sources.tables import read_table
from tests.compare import assert_same


def test_timestamp_forms(spark):
    cases = {
        "2024-01-02 03:04:05": dt.datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04:05.123456": dt.datetime(2024, 1, 2, 3, 4, 5, 123456),
        "2024-01-02T03:04:05Z": dt.datetime(2024, 1, 2, 3, 4, 5),
        "2024-01-02T03:04:05.5+02:00": dt.datetime(2024, 1, 2, 1, 4, 5, 500000),
        "2024-01-02 03:04:05-01:30": dt.datetime(2024, 1, 2, 4, 34, 5),
        "junk": None, "1704131784596": None, "1704131784": None, "2024-01-02": None, "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_utc_timestamp(F.col("t")).alias("ts")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_money_text_rounds_half_up_on_shortest_form(spark):
    values = [0.125, 2.675, 1.005, 10.0, 1234567.891, None, -0.125]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(money_text(F.col("v"))).collect()]
    assert got == ["0.13", "2.68", "1.01", "10.00", "1234567.89", None, "-0.13"]


def test_plain_datetime_text_drops_zero_fraction(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 0, 0, 0, 5000),)],
                               "t timestamp")
    assert [r[0] for r in df.select(plain_datetime_text(F.col("t"))).collect()] == [
        "2024-01-01 00:00:00", "2024-01-01 00:00:00.005000"]


def test_document_key_text(spark):
    keys = ['{"$oid": "65920b55da84e9000000027f"}', '"plain-key"', "42", "not json", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r[0] for r in df.select(document_key_text(F.col("k"))).collect()] == [
        "65920b55da84e9000000027f", "plain-key", "42", "not json", None]


def test_order_folder_reads_each_file_whole(spark, data_dir, work_dir):
    files = read_table(spark, data_dir, "order_files").collect()[:60]
    for i, f in enumerate(files):
        with open(os.path.join(work_dir, f"order-{i:04d}.json"), "w", encoding="utf-8", newline="") as out:
            out.write(f["content"])
    from_folder = read_order_folder(spark, work_dir)
    from_table = spark.createDataFrame([(f"order-{i:04d}.json", f["content"]) for i, f in enumerate(files)],
                                       "name string, content string")
    got = {os.path.basename(r["file_path"]): r["reason"] is None
           for r in ingest.classify_files(from_folder).collect()}
    want = {r["file_path"]: r["reason"] is None
            for r in ingest.classify_files(from_table.withColumnRenamed("name", "file_path")).collect()}
    assert got == want


def test_unreadable_landed_file_stays_pending(spark, data_dir, work_dir):
    landed = read_table(spark, data_dir, "order_lines")
    folder = os.path.join(work_dir, "landed")
    landed.select(*FACT_COLUMNS).repartition(3).write.parquet(folder)
    # A made-up corrupt file among the landed ones.
    with open(os.path.join(folder, "part-99999-corrupt.snappy.parquet"), "wb") as out:
        out.write(b"this is not parquet")
    listed = list_files(spark, folder)
    assert listed.count() == 4
    wh = new_warehouse(spark, os.path.join(work_dir, "wh"))
    appended = wh.load_folder(folder)
    assert appended.count() == landed.count()
    pending = pending_files(listed.select("file_path").withColumn("processed_at", F.current_timestamp()),
                            wh.ledger()).collect()
    assert [os.path.basename(r["file_path"]) for r in pending] == ["part-99999-corrupt.snappy.parquet"]
    assert wh.load_folder(folder).count() == 0
    assert_same(read_landed_folder(spark, folder).select(*FACT_COLUMNS).collect(),
                landed.select(*FACT_COLUMNS).collect())


def test_time_functions_do_not_depend_on_session_zone(spark):
    from ordertide.functions.timestamps import iso_utc_text

    df = spark.createDataFrame([("2024-01-02 03:04:05.5",), ("2024-01-02T03:04:05+02:00",)], "t string")
    expected = [("2024-01-02 03:04:05.500000", "2024-01-02T03:04:05.500000Z"),
                ("2024-01-02 01:04:05", "2024-01-02T01:04:05.000000Z")]
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            ts = parse_utc_timestamp(F.col("t"))
            got = [tuple(r) for r in df.select(plain_datetime_text(ts), iso_utc_text(ts)).collect()]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == expected, zone


def test_previous_row_across_range_partitions(spark):
    from ordertide.operators.ranking import with_previous

    # Made-up rows: one heavy key spread over many partitions, light keys, a null key.
    rows = [("hot", i, f"v{i}") for i in range(500)] + [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"),
                                                         (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, pos int, v string").repartition(7)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        got = {(r["k"], r["pos"]): r["prev"] for r in with_previous(df, "k", ["pos"], "v", "prev").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    for k in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        for before, row in zip([None] + seq, seq):
            expected[(k, row[1])] = before[2] if before else None
    assert got == expected


def test_command_line_lists_and_runs_jobs(spark, data_root, work_dir, capsys):
    import pytest

    from ordertide.__main__ import jobs, main

    assert {"fact_lines", "user_summary", "warehouse_load", "stream_order_lines"} <= set(jobs())
    assert main(["list"]) == 0
    assert "user_summary" in capsys.readouterr().out
    out = f"{work_dir}/count"
    assert main(["run", "fact_row_count", "--data", f"{data_root}/sf0.01", "--out", out]) == 0
    assert spark.read.parquet(out).first()["total_rows"] == read_table(spark, f"{data_root}/sf0.01",
                                                                        "order_lines").count()
    with pytest.raises(Exception):
        main(["run", "fact_row_count", "--data", f"{data_root}/sf0.01", "--out", out])


def test_an_event_that_repeats_a_key_is_malformed(spark):
    values = ['{"operation": "insert", "operation": "delete"}', '{"operation": "insert"}']
    messages = spark.createDataFrame([(bytearray(v.encode()), 0, i, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)],
                                     "value binary, partition int, offset long, timestamp timestamp")
    assert [r["offset"] for r in events.malformed_events(messages).collect()] == [0]
    assert [r["offset"] for r in events.decoded_view(messages).collect()] == [1]
