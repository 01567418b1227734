"""Structured Streaming jobs: capture, order lines, warehouse loading and running aggregates.

Every query has its own durable checkpoint under its job folder, so a restart on
the same folder resumes from the committed offsets.  Outputs are exactly once:
the Parquet file sink records each batch's files in its ``_spark_metadata`` log,
``foreachBatch`` writers overwrite a partition named by the batch id, and landed
order lines are published per batch under names made from the batch id, so a
replayed batch replaces or finds its own output.  The same DataFrame operators
as the batch jobs do the work.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.operators import capture, events, facts, upserts
from ordertide.operators.summary_upkeep import SummaryUpkeep
from ordertide.operators.warehouse import Warehouse
from ordertide.schemas import FACT_DDL
from ordertide.sources import filesystem
from ordertide.sources.topic import DEFAULT_TOPIC, as_messages, kafka_sink_options
from ordertide.streaming import stuck_orders
from ordertide.streaming.folded_log import FoldedLog
from ordertide.streaming.recent_values import without_recent_copies

DEFAULT_LINES_TRIGGER = "10 seconds"
DEFAULT_LOAD_TRIGGER = "30 seconds"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """A processing-time trigger, or run what is available now and stop when ``interval`` is None."""
    return writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)


def _batch_key(checkpoint: str, batch_id: int) -> str:
    """A name for one micro-batch of one query: stable across restarts on its checkpoint."""
    return f"{hashlib.sha256(checkpoint.encode()).hexdigest()}-{batch_id:010d}"


def _overwrite_partition(df: DataFrame, key_column: str, key: str, path: str) -> None:
    (df.withColumn(key_column, F.lit(key)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key_column).parquet(path))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, off the JVM heap, unless a provider is already chosen.

    Per-user totals grow with the number of users; RocksDB keeps that state on local
    disk with changelog checkpoints instead of in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# -- capture: change feed -> topic --------------------------------------------------------

def start_capture(records: DataFrame, job_dir: str, *, bootstrap_servers: str | None = None,
                  topic: str = DEFAULT_TOPIC, interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Tail the change feed and publish one unkeyed JSON envelope per captured record.

    With brokers the envelopes go to Kafka with acknowledgement from all replicas
    and 3 retries; without, to a Parquet folder ``job_dir/topic`` holding the same
    key and value (plus the feed position), written exactly once per batch.
    """
    messages = as_messages(capture.change_envelope(capture.operation_filter(records)))
    checkpoint = f"{job_dir}/_checkpoints/capture"
    if bootstrap_servers:
        writer = (messages.select("key", "value", "headers").writeStream.format("kafka")
                  .options(**kafka_sink_options(bootstrap_servers, topic)))
        return _trigger(writer.option("checkpointLocation", checkpoint), interval).start()
    writer = (messages.drop("headers").writeStream.format("parquet")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, interval).start(f"{job_dir}/topic")


def start_change_copy(records: DataFrame, job_dir: str, database: str = capture.DEFAULT_DATABASE,
                      collection: str = capture.DEFAULT_COLLECTION, interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Keep the watched collection's raw change records in ``job_dir/changes``, each once."""
    writer = (capture.change_feed_source(records, database, collection).writeStream.format("parquet")
              .option("checkpointLocation", f"{job_dir}/_checkpoints/changes"))
    return _trigger(writer, interval).start(f"{job_dir}/changes")


# -- order lines: topic -> landed Parquet ---------------------------------------------------

class OrderLinesJob:
    """The order-lines stream: fact rows to Parquet, per-batch statistics and a quarantine.

    Each non-empty micro-batch of fact rows is handled once, in order:

    1. its statistics are written to ``batch_stats``, in a partition named by the
       batch, so a retry replaces them;
    2. its rows are written to a hidden staging folder, and a marker records that this
       is the batch's finished output;
    3. the finished files are moved into the unpartitioned ``lines`` folder, and a
       second marker records that the batch is complete.

    A replayed batch that was complete adds nothing.  One that was interrupted while
    its files were moved goes on with the rest of the same files, however the replay
    would have split its rows.  A replay carries the same rows: processed_at is the batch's
    timestamp, which Spark keeps in the offset log, and the input offsets are the
    same.  An empty batch writes no file and no statistics row.  Undecodable
    messages go to ``quarantine`` through the Parquet file sink.
    """

    def __init__(self, job_dir: str):
        self.job_dir = job_dir.rstrip("/")
        self.lines_dir = f"{self.job_dir}/lines"
        self.quarantine_dir = f"{self.job_dir}/quarantine"
        self.stats_dir = f"{self.job_dir}/batch_stats"
        self.checkpoints = f"{self.job_dir}/_checkpoints"

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = f"{self.lines_dir}/_batches/{batch_id:012d}"
        ready = f"{self.lines_dir}/_ready/{batch_id:012d}"
        if filesystem.exists(spark, done):
            return
        if staging := filesystem.read_marker(spark, ready):
            self._publish(spark, staging, batch_id, done)
            return
        batch.persist()
        try:
            if batch.isEmpty():
                return
            _overwrite_partition(facts.batch_stats(batch), "stats_batch", f"{batch_id:012d}", self.stats_dir)
            staging = f"{self.lines_dir}/_staging/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            batch.write.parquet(staging)
            filesystem.write_marker(spark, ready, staging)
            self._publish(spark, staging, batch_id, done)
        finally:
            batch.unpersist()

    def _publish(self, spark: SparkSession, staging: str, batch_id: int, done: str) -> None:
        """Move what is left of a finished staging folder into the lines folder."""
        for part in filesystem.parquet_files(spark, staging):
            filesystem.move(spark, part, f"{self.lines_dir}/part-{batch_id:012d}-{part.rsplit('/', 1)[-1]}")
        filesystem.write_marker(spark, done, staging)

    def start_lines(self, messages: DataFrame, interval: str | None = DEFAULT_LINES_TRIGGER,
                    remember_hours: float | None = None) -> StreamingQuery:
        """Land the stream's fact rows; with ``remember_hours``, orders published again within that time only once.

        Only inserts pass through the state that remembers them.
        """
        if remember_hours is not None:
            use_rocksdb_state(messages.sparkSession)
            inserts = events.decode_events(messages).where(F.col("is_event") & (F.col("event.operation") == "insert"))
            messages = without_recent_copies(inserts, remember_hours)
        writer = (events.fact_lines(messages).writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", f"{self.checkpoints}/lines"))
        return _trigger(writer, interval).start()

    def start_quarantine(self, messages: DataFrame, interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
        writer = (events.malformed_events(messages).writeStream.format("parquet")
                  .option("checkpointLocation", f"{self.checkpoints}/quarantine"))
        return _trigger(writer, interval).start(self.quarantine_dir)

    def run(self, spark: SparkSession, messages: DataFrame, interval: str | None = None) -> DataFrame:
        """Run the lines and quarantine queries and return the landed lines."""
        await_all([self.start_lines(messages, interval), self.start_quarantine(messages, interval)])
        return self.lines(spark)

    def lines(self, spark: SparkSession) -> DataFrame:
        if not filesystem.parquet_files(spark, self.lines_dir):
            return spark.createDataFrame([], FACT_DDL)
        return spark.read.schema(FACT_DDL).parquet(self.lines_dir)

    def stats(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.stats_dir).drop("stats_batch")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.quarantine_dir)


# -- running aggregates over the fact-row stream ----------------------------------------------

DISTINCT_COLUMNS = {"orders": "order_id", "documents": "mongodb_id", "products": "product_id", "users": "user_id"}


def start_distinct_estimates(messages: DataFrame, job_dir: str, lg_config_k: int = 14,
                             interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Running row count and HyperLogLog estimates of distinct orders, documents, products, users.

    Each column keeps one mergeable DataSketches HLL sketch in the state store
    (relative standard error about 0.8% at ``lg_config_k`` 14), so the state is a few
    kilobytes whatever the stream size; nulls are not counted.  Each batch writes
    the estimates of the merged sketches as one row in its own partition;
    :func:`distinct_estimates_view` reads the latest.
    """
    use_rocksdb_state(messages.sparkSession)
    rows = events.fact_lines(messages)
    sketches = rows.agg(F.count(F.lit(1)).alias("fact_rows"),
                        *[F.hll_sketch_agg(col, lg_config_k).alias(name) for name, col in DISTINCT_COLUMNS.items()])
    out = f"{job_dir}/distinct_estimates"

    def write(batch: DataFrame, batch_id: int) -> None:
        estimates = batch.select("fact_rows", *[F.hll_sketch_estimate(name).alias(name) for name in DISTINCT_COLUMNS])
        _overwrite_partition(estimates, "batch", f"{batch_id:012d}", out)

    writer = (sketches.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", f"{job_dir}/_checkpoints/distinct_estimates"))
    return _trigger(writer, interval).start()


def distinct_estimates_view(spark: SparkSession, job_dir: str) -> DataFrame:
    """The estimates after the latest batch."""
    rows = spark.read.parquet(f"{job_dir}/distinct_estimates")
    latest = rows.agg(F.max_by(F.struct("fact_rows", *DISTINCT_COLUMNS), F.col("batch")).alias("e"))
    return latest.select("e.*")


def _latest_totals(log: DataFrame) -> DataFrame:
    """The latest totals of each user."""
    latest = log.groupBy("user_id").agg(F.max_by(
        F.struct("line_count", "total_amount", "total_items", "last_created_at", "batch"), F.col("batch")).alias("t"))
    return latest.select("user_id", "t.*")


def _user_totals_log(job_dir: str) -> FoldedLog:
    return FoldedLog(f"{job_dir}/user_totals", _latest_totals)


def start_user_totals(messages: DataFrame, job_dir: str,
                      interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Running per-user lines, spend, items and latest order time, kept in the state store.

    Each batch appends only the users it changed (update mode) to a log that is folded
    from time to time; :func:`user_totals_view` reads the latest row per user.
    """
    use_rocksdb_state(messages.sparkSession)
    rows = events.fact_lines(messages)
    totals = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("line_total").alias("total_amount"),
        F.sum("quantity").cast("bigint").alias("total_items"),
        F.max("created_at").alias("last_created_at"))
    log = _user_totals_log(job_dir)
    writer = (totals.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: log.append(batch.withColumn("batch", F.lit(batch_id).cast("long")), batch_id))
              .option("checkpointLocation", f"{job_dir}/_checkpoints/user_totals"))
    return _trigger(writer, interval).start()


def user_totals_view(spark: SparkSession, job_dir: str) -> DataFrame:
    """The current totals of each user."""
    return _user_totals_log(job_dir).read(spark).drop("batch")


def _net_spend_log(job_dir: str) -> FoldedLog:
    return FoldedLog(f"{job_dir}/order_facts", upserts.latest_facts)


def start_net_spend(messages: DataFrame, job_dir: str, interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Keep what events state about orders, so that spend follows updates and deletes too.

    Each batch appends its facts to a log.  Facts merge in any order, so a change may
    come before its insert and copies of a message in different batches.
    """
    log = _net_spend_log(job_dir)
    writer = (upserts.stated_facts(messages).writeStream
              .foreachBatch(lambda batch, batch_id: log.append(upserts.once_per_value(batch), batch_id))
              .option("checkpointLocation", f"{job_dir}/_checkpoints/net_spend"))
    return _trigger(writer, interval).start()


def net_spend_view(spark: SparkSession, job_dir: str) -> DataFrame:
    """Per user, the orders, spend and items of the orders as they are now."""
    rows = upserts.current_rows(_net_spend_log(job_dir).read(spark))
    return facts.user_summary(rows).drop("computed_at")


def start_stuck_orders(messages: DataFrame, job_dir: str, days: float = 3, late: str = "1 day",
                       interval: str | None = DEFAULT_LINES_TRIGGER) -> StreamingQuery:
    """Append an alert to ``job_dir/alerts`` for each order that stays in one status for more than ``days``."""
    use_rocksdb_state(messages.sparkSession)
    alerts = stuck_orders.stuck_orders(stuck_orders.status_events(messages), days, late)
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", f"{job_dir}/_checkpoints/stuck_orders")
    return _trigger(writer, interval).start(f"{job_dir}/alerts")


# -- continuous warehouse load ------------------------------------------------------------

def start_monitor_load(landed: DataFrame, warehouse: Warehouse, job_dir: str,
                       interval: str | None = DEFAULT_LOAD_TRIGGER, folder: str | None = None,
                       summary: SummaryUpkeep | None = None) -> StreamingQuery:
    """Load each new landed file into orders_fact once, polling on a processing-time trigger.

    ``landed`` is a stream of landed rows with their ``file_path``.  Each batch
    loads its pending files into a partition named by the batch, and the ledger
    keeps files from loading twice across restarts.  With ``folder``, the landed folder
    behind the stream, a batch loads all files still pending there: one that could not
    be read stops nothing and is tried again with every later batch.  With ``summary``,
    orders_summary follows every load.
    """
    checkpoint = f"{job_dir}/_checkpoints/monitor_load"

    def load(batch: DataFrame, batch_id: int) -> None:
        key = _batch_key(checkpoint, batch_id)
        if folder:
            warehouse.load_folder(folder, load_batch=key)
        else:
            warehouse.load(batch, load_batch=key)
        if summary:
            summary.update()

    writer = landed.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return _trigger(writer, interval).start()
