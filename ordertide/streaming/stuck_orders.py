"""Alerts for orders that stay in one status too long, raised while the topic is being read."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordertide.functions.timestamps import parse_utc_timestamp
from ordertide.operators.events import decoded_view
from ordertide.streaming.buckets import state_bucket

DONE = ("DELIVERED", "CANCELLED")
_EVENT = ["micros", "partition", "offset", "operation", "status", "digest", "read_micros"]


def status_events(messages: DataFrame) -> DataFrame:
    """What each change event with a readable capture time says about its order's status.

    ``operation`` is null for events that say nothing; they still tell how far the stream is.
    Status text is trimmed and upper-cased.
    """
    operation, changed = F.col("operation"), F.col("updated_fields")["status"]
    # The map holds text as it is and other values as JSON; only the message tells them apart.
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(F.col("value").cast("string")), "$.updated_fields.status", "variant"))
    status = F.when(operation == "insert", F.col("data.status")).when((operation == "update") & (kind == "STRING"), changed)
    order = F.when(operation == "insert", F.col("data._id")).when(operation.isin("update", "delete"), F.col("document_key"))
    says = order.isNotNull() & ((operation != "update") | status.isNotNull())
    return (decoded_view(messages).withColumn("captured_at", parse_utc_timestamp(F.col("cdc_timestamp"))).where("captured_at IS NOT NULL")
            .select("captured_at", F.when(says, order).alias("mongodb_id"), F.when(says, operation).alias("operation"),
                    F.upper(F.trim(status)).alias("status"), F.unix_micros("captured_at").alias("micros"), "partition", "offset",
                    F.xxhash64("value").alias("digest"), F.unix_micros("timestamp").alias("read_micros")))


def stays(events: list[list]) -> list[list]:
    """[status, since, until] of one order from its events; ``until`` is None for the present status.

    Of copies of one event the first that was published counts.
    """
    first: dict[int, list] = {}
    for event in sorted(events, key=lambda e: (e[6], e[1], e[2])):
        first.setdefault(event[5], event)
    found, alive, present = [], False, None
    for micros, _, _, operation, status, *_ in sorted(first.values(), key=lambda e: e[:3]):
        alive = operation == "insert" or (alive and operation == "update")
        if present and (not alive or status not in (None, present[0])):
            present[2], present = micros, None
        if alive and status is not None and present is None:
            present = [status, micros, None]
            found.append(present)
    return found


def stuck_orders(events: DataFrame, days: float = 3, late: str = "1 day") -> DataFrame:
    """One row per stay of an order in one status for more than ``days``, except in ``DONE``.

    ``events`` is a stream of :func:`status_events`.  An alert is raised once, when the capture times
    read so far, less ``late``, have passed ``alert_at``.  Events may come in any order within ``late``;
    later ones are left out.  The state holds the events of each order, many orders in one entry; a timer
    wakes an entry for its next alert.
    """
    limit = int(days * 86_400_000_000)

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        orders = json.loads(state.get[0]) if state.exists else {}  # events and starts of the stays reported, by order
        if not state.hasTimedOut:
            for batch in batches:
                for order, *event in json.loads(batch[["mongodb_id", *_EVENT]].to_json(orient="values")):
                    orders.setdefault(order, ([], []))[0].append(event)
        now = state.getCurrentWatermarkMs() * 1000
        due, waiting = [], []
        for order, (known, raised) in orders.items():
            slow = [x for x in stays(known) if x[0] not in DONE and x[1] not in raised and (x[2] is None or x[2] - x[1] > limit)]
            own = [(order, status, since) for status, since, _ in slow if since + limit < now]
            raised += [x[2] for x in own]
            due += own
            waiting += [x[1] + limit for x in slow if x[1] + limit >= now]
        state.update((json.dumps(orders),))
        if waiting:
            state.setTimeoutTimestamp(max(min(waiting) // 1000, now // 1000 + 1))
        if due:
            yield pd.DataFrame(due, columns=["mongodb_id", "status", "since"])

    since = F.timestamp_micros("since")
    # The generator keeps the filter behind the watermark, which all events move on.
    return (events.withWatermark("captured_at", late).select("captured_at", F.explode(F.array(F.struct("mongodb_id", *_EVENT))).alias("e"))
            .select("captured_at", "e.*").where("operation IS NOT NULL")
            .withColumn("bucket", state_bucket("mongodb_id")).groupBy("bucket")
            .applyInPandasWithState(watch, "mongodb_id STRING, status STRING, since LONG", "orders STRING", "append",
                                    GroupStateTimeout.EventTimeTimeout)
            .select("mongodb_id", "status", since.alias("since"), F.timestamp_micros(F.col("since") + limit).alias("alert_at")))
