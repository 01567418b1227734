"""Capture that goes on behind a resume token."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordertide.operators.capture import document_key_text, operation_filter
from ordertide.plans import streams
from ordertide.sources.tables import read_table, table_path
from ordertide.sources.token_feed import saved_token


def _expected(records, after, last="~"):
    kept = operation_filter(records).where((F.col("resume_token") > after) & (F.col("resume_token") <= last))
    return sorted(map(tuple, kept.select("resume_token", "operationType", document_key_text(F.col("documentKey._id"))).collect()))


def test_capture_goes_on_behind_a_saved_token(spark, data_dir):
    records = read_table(spark, data_dir, "change_records")
    saved = streams.token_before(records, "2024-04-01 00:00:00")
    got = sorted(map(tuple, streams.capture_resume(spark, data_dir).collect()))
    assert got == _expected(records, saved) and 0 < len(got) < len(_expected(records, ""))


def test_stops_restarts_and_new_jobs_lose_and_repeat_nothing(spark, data_root, work_dir):
    records = read_table(spark, f"{data_root}/sf0.01", "change_records").persist()
    tokens = sorted(r[0] for r in records.select("resume_token").collect())
    cuts = ["", tokens[len(tokens) // 3], tokens[len(tokens) // 2], "~"]
    feed, job = f"{work_dir}/feed", f"{work_dir}/job"
    for after, last in zip(cuts, cuts[1:]):
        part = records.where((F.col("resume_token") > after) & (F.col("resume_token") <= last))
        part.repartition(3).write.mode("append").option("parquet.block.size", 20_000).parquet(feed)
        assert sorted(map(tuple, streams.capture_from(spark, feed, job, None).collect())) == _expected(records, after, last)
        assert streams.capture_from(spark, feed, job, None).isEmpty()  # a further run
    assert saved_token(spark, f"{job}/_checkpoints/capture") == records.agg(F.max("resume_token")).first()[0]
    # Another job takes over from any token.
    other = streams.capture_from(spark, feed, f"{work_dir}/other", cuts[2])
    assert sorted(map(tuple, other.collect())) == _expected(records, cuts[2])


def test_feed_without_records_publishes_nothing(spark, data_root, work_dir):
    records = read_table(spark, f"{data_root}/sf0.001", "change_records")
    records.limit(0).write.parquet(f"{work_dir}/feed")
    assert streams.capture_from(spark, f"{work_dir}/feed", f"{work_dir}/job", None).isEmpty()
    assert streams.capture_from(spark, table_path(f"{data_root}/sf0.001", "change_records"), f"{work_dir}/late", "~").isEmpty()
