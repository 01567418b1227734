"""De-duplicating a live topic while remembering past values for a limited time only."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ordertide.streaming.buckets import state_bucket

_SECOND, _NEVER = 1_000_000, -2**62
_PLACE = ["digest", "micros", "partition", "offset"]


def without_recent_copies(messages: DataFrame, hours: float = 24) -> DataFrame:
    """Drop each message whose value was last seen at most ``hours`` before it, by timestamp.

    The nearest earlier copy counts, even if it was dropped itself; after a longer pause a
    value counts as new.  The state keeps one time per value, many values in one
    entry, in whatever batches the copies come, and forgets it ``hours`` after the last copy was read.  That
    clock is the time of reading, so no message is ever dropped for being late; only a
    stream that works off a backlog of more than ``hours`` in several batches may take a
    copy for new.  A copy that comes after a younger one is dropped.  Keeps ``value``,
    ``timestamp``, ``partition`` and ``offset``; null values are left out.
    """
    window = int(hours * 3600 * _SECOND)
    schema = "value BINARY, micros LONG, partition INT, offset LONG"

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}  # latest time and when to forget it, by digest
        if not state.hasTimedOut:
            values, places, read = {}, [], 0
            for batch in batches:  # copies share their value, so it is kept once
                values.update(zip(batch["digest"], batch["value"]))
                places.append(batch[_PLACE])
                read = int(batch["read_ms"].iloc[0])
            rows = pd.concat(places).sort_values(_PLACE)
            digests, times = rows["digest"].to_numpy(), rows["micros"].to_numpy()
            first = np.append(True, digests[1:] != digests[:-1])
            seen = np.array([known[x][0] if x in known else _NEVER for x in digests[first]], np.int64)[np.cumsum(first) - 1]
            latest = np.maximum(times, seen)
            before = np.where(first, seen, np.append(_NEVER, latest[:-1]))
            last = np.append(first[1:], True)
            known.update((x, (at, read + window // 1000)) for x, at in zip(digests[last], latest[last].tolist()))
            new = rows[times - before > window]
            if len(new):
                yield pd.DataFrame({"value": [values[x] for x in new["digest"]], **{x: new[x].to_numpy() for x in _PLACE[1:]}})
        now = state.getCurrentWatermarkMs()
        known = {x: own for x, own in known.items() if own[1] >= now}
        if known:
            state.update((json.dumps(known),))
            state.setTimeoutTimestamp(min(own[1] for own in known.values()))
        else:
            state.remove()

    read = messages.where("value IS NOT NULL").withColumn("read_at", F.current_timestamp()).withWatermark("read_at", "0 seconds")
    return (read.select(F.sha2("value", 256).alias("digest"), "value", "read_at", F.unix_millis("read_at").alias("read_ms"), F.unix_micros("timestamp").alias("micros"), "partition", "offset")
            .withColumn("bucket", state_bucket("digest")).groupBy("bucket")
            .applyInPandasWithState(keep, schema, "known STRING", "append", GroupStateTimeout.EventTimeTimeout)
            .select("value", F.timestamp_micros("micros").alias("timestamp"), "partition", "offset"))
