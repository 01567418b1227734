"""The event topic: Kafka when brokers are configured, a Parquet folder of messages otherwise.

Both give the same columns (key, value, topic, partition, offset, timestamp,
timestampType), so every job downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import TOPIC_DDL

DEFAULT_TOPIC = "orders-cdc"
# Producer settings for publishing: acknowledgement from all replicas, up to 3 retries.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def read_topic(spark: SparkSession, topic: str = DEFAULT_TOPIC, *, bootstrap_servers: str | None = None,
               folder: str | None = None, file_glob: str = "*.parquet", streaming: bool = False,
               max_files_per_trigger: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read the topic from its earliest offset, as a batch or as a stream.

    A stream that starts on a long backlog reads it in bounded micro-batches when
    ``max_offsets_per_trigger`` (Kafka) or ``max_files_per_trigger`` (folder) is set.
    """
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return (reader.load()
                .select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType"))
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder of messages")
    if streaming:
        reader = spark.readStream.schema(TOPIC_DDL).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        messages = reader.parquet(folder)
    else:
        messages = spark.read.option("pathGlobFilter", file_glob).parquet(folder)
    # A folder that the capture job published to holds one topic and doesn't name it.
    return messages.where(F.coalesce("topic", F.lit(topic)) == topic)


def topic_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every message of ``topic`` with its fields exactly as stored; nothing is decoded."""
    return messages.where(F.col("topic") == topic).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def kafka_sink_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for writing unkeyed messages to ``topic`` with full acknowledgement."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **PRODUCER_OPTIONS}


def as_messages(envelopes: DataFrame, position: str | None = "resume_token") -> DataFrame:
    """Unkeyed UTF-8 messages of JSON envelope text, with the feed position kept alongside.

    ``headers`` carries the position for Kafka; the offline folder keeps it as a column.
    """
    cols = [F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value")]
    if position:
        cols = [F.col(position)] + cols + [F.array(F.struct(
            F.lit(position).alias("key"), F.encode(F.col(position), "UTF-8").alias("value"))).alias("headers")]
    return envelopes.select(*cols)


def write_topic(messages: DataFrame, topic: str = DEFAULT_TOPIC, *, bootstrap_servers: str | None = None,
                folder: str | None = None) -> None:
    """Publish a batch of messages: to Kafka with full acknowledgement, or append to a folder."""
    if bootstrap_servers:
        (messages.select("key", "value", *[c for c in ("headers",) if c in messages.columns])
         .write.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).save())
        return
    if folder is None:
        raise ValueError("give bootstrap_servers or a folder for the messages")
    messages.drop("headers").write.mode("append").parquet(folder)
