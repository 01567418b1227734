"""Change events on the topic: decoding, flattening and the fact rows of inserted orders.

All work is built-in expressions in one narrow stage per message: the value is
parsed once with a fixed schema, so there is no shuffle between the topic and the
fact rows.  Fields whose JSON type does not fit their column read as null while the
rest of the event is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.documents import parse_event
from ordertide.functions.json import is_strict_object
from ordertide.functions.timestamps import parse_utc_timestamp, run_time, seconds_between
from ordertide.operators.ranking import with_previous
from ordertide.schemas import FACT_COLUMNS

_ENVELOPE_FIELDS = ["operation", "timestamp", "database", "collection", "document_key",
                    "data", "updated_fields", "removed_fields"]


def _value_text() -> Column:
    return F.col("value").cast("string")


def decode_events(messages: DataFrame) -> DataFrame:
    """Parse each message value against the event schema.

    Adds ``event`` (the typed envelope) and ``is_event``: true when the value is
    valid UTF-8 text of one JSON object and nothing else.  Null, empty, truncated,
    plain-text and non-object values give ``is_event`` false, and so does an object that
    repeats a key, since readers differ on which value counts.  The parse sits inside a generator so
    that filters on its fields cannot be pushed below it and repeat the parse.
    """
    decoded = messages.select("*", F.explode(F.array(parse_event(_value_text()))).alias("event"))
    text = _value_text()
    is_event = F.is_valid_utf8(text) & is_strict_object(text)
    return decoded.withColumn("is_event", F.coalesce(is_event, F.lit(False)))


def decoded_view(messages: DataFrame) -> DataFrame:
    """The decodable events with message position and envelope fields."""
    d = decode_events(messages).where("is_event")
    return d.select("partition", "offset", "timestamp", "value",
                    *[F.col(f"event.{n}").alias("cdc_timestamp" if n == "timestamp" else n)
                      for n in _ENVELOPE_FIELDS])


def malformed_events(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a decodable change event, one row per message.

    raw_value is the value as UTF-8 text with invalid bytes replaced; null stays null.
    """
    return (decode_events(messages).where(~F.col("is_event"))
            .select("partition", "offset", "timestamp",
                    F.make_valid_utf8(_value_text()).alias("raw_value")))


def quarantine_report(messages: DataFrame, prefix_bytes: int = 16) -> DataFrame:
    """Malformed messages per UTC hour and first bytes, to spot a producer that misbehaves.

    The prefix is compared as bytes and may cut a character; null values are one
    group.  Distinct values are counted by digest, so message bodies are not shuffled.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    bad = decode_events(messages).where(~F.col("is_event")).select(
        hour.alias("hour"), F.substring("value", 1, prefix_bytes).alias("first_bytes"),
        value_digest(F.col("value")).alias("digest"), "timestamp")
    return (bad.groupBy("hour", "first_bytes")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("digest").alias("distinct_values"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def flatten_orders(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Lift order fields out of every decodable event, whatever its operation.

    ``_id`` becomes mongodb_id, both timestamps are parsed as UTC and the run's
    time is stamped as processed_at.
    """
    d = decoded_view(messages)
    return d.select(
        "partition", "offset", "operation",
        "cdc_timestamp",
        F.col("data._id").alias("mongodb_id"),
        F.col("data.order_id").alias("order_id"),
        F.col("data.user_id").alias("user_id"),
        F.col("data.amount").alias("amount"),
        F.col("data.status").alias("status"),
        F.col("data.items").alias("items"),
        parse_utc_timestamp(F.col("data.created_at")).alias("created_at"),
        parse_utc_timestamp(F.col("data.updated_at")).alias("updated_at"),
        run_time(now).alias("processed_at"),
    )


def insert_filter(flat: DataFrame) -> DataFrame:
    """Keep events whose operation is exactly 'insert'; other spellings and nulls drop."""
    return flat.where(F.col("operation") == "insert").drop("operation")


def explode_items(inserts: DataFrame) -> DataFrame:
    """One row per item with its 0-based position; null or empty items give no row."""
    return inserts.select(
        "*", F.posexplode("items").alias("item_index", "item")).drop("items")


def fact_rows(items: DataFrame) -> DataFrame:
    """The 13 fact columns from exploded items; line_total is quantity times price."""
    return items.select(
        "mongodb_id", "order_id", "user_id", "amount", "status",
        F.col("item.product_id").alias("product_id"),
        F.col("item.product_name").alias("product_name"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.price").alias("price"),
        (F.col("item.quantity") * F.col("item.price")).alias("line_total"),
        "created_at", "updated_at", "processed_at",
    )


def fact_lines(messages: DataFrame, now: Column | None = None) -> DataFrame:
    """Fact rows of every inserted order on the topic: decode, flatten, filter, explode."""
    return fact_rows(explode_items(insert_filter(flatten_orders(messages, now)))).select(*FACT_COLUMNS)


def event_digest(messages: DataFrame) -> DataFrame:
    """Audit digest per decodable event: operation, key, order fields, counts and size."""
    d = decoded_view(messages)
    items = F.col("data.items")
    return d.select(
        "partition", "offset",
        F.upper("operation").alias("operation"),
        "document_key",
        F.col("data.order_id").alias("order_id"),
        F.col("data.user_id").alias("user_id"),
        F.col("data.amount").alias("amount"),
        F.col("data.status").alias("status"),
        F.when(items.isNotNull(), F.size(items)).alias("item_count"),
        F.when(F.col("updated_fields").isNotNull(),
               F.array_sort(F.map_keys("updated_fields"))).alias("updated_fields"),
        "removed_fields",
        F.octet_length("value").alias("message_bytes"),
    )


def operation_counts(messages: DataFrame) -> DataFrame:
    """Events and distinct document keys per operation as written (null is one group)."""
    return (decoded_view(messages).groupBy("operation")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.countDistinct("document_key").alias("documents")))


def updated_field_counts(messages: DataFrame) -> DataFrame:
    """How many update events change or remove each field path."""
    d = decoded_view(messages).where(F.col("operation") == "update")
    changed = F.coalesce(F.map_keys("updated_fields"), F.array().cast("array<string>"))
    removed = F.coalesce(F.col("removed_fields"), F.array().cast("array<string>"))
    per_event = d.select(changed.alias("changed"), removed.alias("removed"),
                         F.explode(F.array_distinct(F.concat(changed, removed))).alias("field"))
    return (per_event.where(F.col("field").isNotNull()).groupBy("field")
            .agg(F.sum(F.array_contains("changed", F.col("field")).cast("long")).alias("updated"),
                 F.sum(F.array_contains("removed", F.col("field")).cast("long")).alias("removed")))


def capture_lag_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delay in seconds from capture time to broker time: exact count and max, approximate quantiles.

    The quantile sketch is merged across partitions, so the result is one small row
    whatever the number of messages.
    """
    d = decoded_view(messages).select(
        seconds_between(F.col("timestamp"), parse_utc_timestamp(F.col("cdc_timestamp"))).alias("lag"))
    return (d.where(F.col("lag").isNotNull())
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
                 F.max("lag").alias("max_lag"))
            .select("messages", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_lag"))


def first_copies(messages: DataFrame) -> DataFrame:
    """One message per distinct value: the copy with the earliest timestamp, partition, offset.

    All null values count as copies of each other.  The aggregation combines copies
    on the map side, so a value repeated very often does not load one task.
    """
    first = F.min(F.struct("timestamp", "partition", "offset", "key", "topic", "timestampType"))
    return (messages.groupBy("value")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("first.key", "value", "first.topic", "first.partition", "first.offset",
                    "first.timestamp", "first.timestampType", "copies"))


def value_digest(value: Column) -> Column:
    """A compact stand-in for a message value: its SHA-256 digest and its length in bytes.

    Equal values give equal digests; distinct values colliding in both is not a
    practical possibility.  Null values give a null digest, one group of their own.
    """
    return F.when(value.isNotNull(), F.struct(F.sha2(value, 256).alias("sha256"),
                                              F.octet_length(value).alias("bytes")))


def event_dedup(messages: DataFrame) -> DataFrame:
    """Position and count of the first copy of every distinct message value.

    Only positions are needed, so copies are grouped by the value's digest: the
    shuffle carries 40 bytes per message group instead of the message body.
    """
    first = F.min(F.struct("timestamp", "partition", "offset"))
    return (messages.groupBy(value_digest(F.col("value")).alias("digest"))
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("first.partition", "first.offset", "first.timestamp", "copies"))


def status_transitions(messages: DataFrame) -> DataFrame:
    """How orders move between statuses: counts of consecutive (from, to) status values.

    Each document's status sequence is the status of its insert events and the
    ``status`` of its update events, in capture order (capture time, partition,
    offset) over the de-duplicated messages.  Statuses are compared trimmed and
    upper-cased, since producers write them in mixed case; a value equal to the
    previous one is no transition.  The previous status comes from one range sort,
    so a document with a very long history is spread over several tasks.
    """
    events = decoded_view(messages).withColumn("cap_ts", parse_utc_timestamp(F.col("cdc_timestamp")))
    status = (F.when(F.col("operation") == "insert", F.col("data.status"))
              .when((F.col("operation") == "update") & F.map_contains_key("updated_fields", "status"),
                    F.col("updated_fields")["status"]))
    has_status = (F.col("operation") == "insert") | (
        (F.col("operation") == "update") & F.coalesce(F.map_contains_key("updated_fields", "status"), F.lit(False)))
    steps = (events.where(has_status & F.col("document_key").isNotNull() & F.col("cap_ts").isNotNull())
             # Copies of a message count once, at the first one's position; only its status is shuffled.
             .groupBy(value_digest(F.col("value")).alias("digest"))
             .agg(F.min(F.struct("timestamp", "partition", "offset")).alias("first"),
                  F.any_value(F.struct("document_key", "cap_ts", F.upper(F.trim(status)).alias("to_status"))).alias("step"))
             .select("step.*", "first.partition", "first.offset"))
    moves = with_previous(steps, "document_key", ["cap_ts", "partition", "offset"], "to_status",
                          "from_status").where(
        F.col("from_status").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (moves.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("document_key").alias("documents")))
