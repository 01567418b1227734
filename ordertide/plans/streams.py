"""Streaming jobs run over the tables of a data folder until the input is consumed.

Each run takes a new folder under the shared folder for its checkpoints and
outputs, runs with an available-now trigger and returns a batch read of what the
stream wrote.  The same functions take a processing-time interval for a live run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timestamps import utc_instant
from ordertide.operators import capture
from ordertide.operators.warehouse import new_warehouse
from ordertide.schemas import CHANGE_RECORD_DDL, LANDED_DDL
from ordertide.session import new_run_dir
from ordertide.sources.tables import read_table, read_table_stream, stream_location, table_path
from ordertide.sources.token_feed import read_from_token, saved_token
from ordertide.sources.topic import as_messages, read_topic, write_topic
from ordertide.streaming import jobs


def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    folder, pattern = stream_location(spark, data_dir, "cdc_messages")
    return read_topic(spark, folder=folder, file_glob=pattern, streaming=True)


def stream_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic to landed Parquet lines, with quarantine and per-batch statistics."""
    job = jobs.OrderLinesJob(new_run_dir(spark, "stream_order_lines"))
    return job.run(spark, _message_stream(spark, data_dir))


def stream_dedup_lines(spark: SparkSession, data_dir: str, remember_hours: float = 24) -> DataFrame:
    """Landed lines of each order of the live topic, once although events are published again within a day."""
    job = jobs.OrderLinesJob(new_run_dir(spark, "stream_dedup_lines"))
    jobs.await_all([job.start_lines(_message_stream(spark, data_dir), None, remember_hours)])
    return job.lines(spark)


def stuck_orders(spark: SparkSession, data_dir: str, days: float = 3) -> DataFrame:
    """Orders that stayed in one status for more than three days, one alert per stay.

    What is on the topic is read in one batch, so no event comes late.
    """
    job_dir = new_run_dir(spark, "stuck_orders")
    jobs.await_all([jobs.start_stuck_orders(_message_stream(spark, data_dir), job_dir, days, late="0 seconds", interval=None)])
    return spark.read.parquet(f"{job_dir}/alerts")


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order-lines stream, then start it again on the same checkpoint.

    The second run finds every offset committed and adds no rows and no files.
    """
    job = jobs.OrderLinesJob(new_run_dir(spark, "stream_restart"))
    job.run(spark, _message_stream(spark, data_dir))
    return job.run(spark, _message_stream(spark, data_dir))


def parquet_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows appended to an unpartitioned Parquet folder exactly once per batch."""
    job = jobs.OrderLinesJob(new_run_dir(spark, "parquet_append_sink"))
    jobs.await_all([job.start_lines(_message_stream(spark, data_dir), None)])
    return job.lines(spark)


def stream_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics table the order-lines stream keeps, one row per landed batch."""
    job = jobs.OrderLinesJob(new_run_dir(spark, "stream_batch_stats"))
    job.run(spark, _message_stream(spark, data_dir))
    return job.stats(spark)


def stream_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    job_dir = new_run_dir(spark, "stream_distinct_estimates")
    jobs.await_all([jobs.start_distinct_estimates(_message_stream(spark, data_dir), job_dir, interval=None)])
    return jobs.distinct_estimates_view(spark, job_dir)


def stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    job_dir = new_run_dir(spark, "stream_user_totals")
    jobs.await_all([jobs.start_user_totals(_message_stream(spark, data_dir), job_dir, interval=None)])
    return jobs.user_totals_view(spark, job_dir)


def stream_net_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's spend over the topic as orders are inserted, changed and deleted."""
    job_dir = new_run_dir(spark, "stream_net_spend")
    jobs.await_all([jobs.start_net_spend(_message_stream(spark, data_dir), job_dir, interval=None)])
    return jobs.net_spend_view(spark, job_dir)


def stream_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change feed to topic messages; returns the published messages with their feed position."""
    job_dir = new_run_dir(spark, "stream_capture")
    records = read_table_stream(spark, data_dir, "change_records", CHANGE_RECORD_DDL)
    jobs.await_all([jobs.start_capture(records, job_dir, interval=None)])
    return spark.read.parquet(f"{job_dir}/topic").select("resume_token", "key", "value")


def token_before(records: DataFrame, moment: str) -> str | None:
    """The greatest resume token of the records committed before a UTC ``moment``."""
    return records.where(F.col("cluster_time") < utc_instant(F.lit(moment))).agg(F.max("resume_token")).first()[0]


def capture_resume(spark: SparkSession, data_dir: str, saved: str | None = None, down_since: str = "2024-04-01 00:00:00") -> DataFrame:
    """Go on with capture behind a saved feed position; returns what was published since.

    Without a ``saved`` token it is the last one from before ``down_since``.
    """
    saved = saved or token_before(read_table(spark, data_dir, "change_records"), down_since)
    return capture_from(spark, table_path(data_dir, "change_records"), new_run_dir(spark, "capture_resume"), saved)


def capture_from(spark: SparkSession, feed: str, job_dir: str, saved: str | None) -> DataFrame:
    """Publish the envelopes of all records behind ``saved``, or behind where ``job_dir`` left off.

    Returns the position, operation and document key of each message of this run.
    """
    before = saved_token(spark, f"{job_dir}/_checkpoints/capture") or saved or ""
    jobs.await_all([jobs.start_capture(read_from_token(spark, feed, saved), job_dir, interval=None)])
    value = F.col("value").cast("string")
    return (spark.read.schema("resume_token STRING, key BINARY, value BINARY").parquet(f"{job_dir}/topic")
            .where(F.col("resume_token") > before)
            .select("resume_token", F.get_json_object(value, "$.operation").alias("operation"),
                    F.get_json_object(value, "$.document_key").alias("document_key")))


def change_feed_connector(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Everything a stream of change records holds of the watched collection, kept as a table."""
    job_dir = new_run_dir(spark, "change_feed_connector")
    jobs.await_all([jobs.start_change_copy(records, job_dir, interval=None)])
    return spark.read.schema(CHANGE_RECORD_DDL).parquet(f"{job_dir}/changes")


def event_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every envelope as an unkeyed UTF-8 message; returns the messages read back."""
    out = f"{new_run_dir(spark, 'event_publish')}/topic"
    envelopes = capture.change_envelope(capture.operation_filter(read_table(spark, data_dir, "change_records")))
    write_topic(as_messages(envelopes, position=None), folder=out)
    return spark.read.parquet(out)


def warehouse_monitor_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous load of new landed files; returns the rows it appended to orders_fact.

    The landed table is seen as a stream of new files; the warehouse starts from
    the data folder's ledger.  The summary is rebuilt when the stream stops.
    """
    job_dir = new_run_dir(spark, "warehouse_monitor_load")
    wh = new_warehouse(spark, f"{job_dir}/warehouse")
    wh.seed_ledger(read_table(spark, data_dir, "load_ledger"))
    landed = read_table_stream(spark, data_dir, "order_lines", LANDED_DDL)
    jobs.await_all([jobs.start_monitor_load(landed, wh, job_dir, interval=None)])
    wh.refresh_summary()
    return wh.fact()


