"""Jobs that keep state over the live topic, against batch versions.  Repeated messages are made up from the table's."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ordertide.functions.timestamps import parse_utc_timestamp
from ordertide.operators import events
from ordertide.plans import streams
from ordertide.sources.tables import read_table
from ordertide.sources.topic import read_topic
from ordertide.streaming import buckets, jobs
from ordertide.streaming.stuck_orders import DONE, stays, status_events


def _rows(lines):
    return sorted(map(str, lines.drop("processed_at").collect()))


def _kept(messages, hours):
    """The messages whose nearest earlier copy is older than ``hours``."""
    order = Window.partitionBy("value").orderBy("timestamp", "partition", "offset")
    gap = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(order))
    return messages.withColumn("gap", gap).where(F.col("gap").isNull() | (F.col("gap") > int(hours * 3600 * 1e6)))


def test_lines_of_republished_orders_land_once_within_a_day(spark, data_dir):
    messages = read_table(spark, data_dir, "cdc_messages")
    assert _rows(streams.stream_dedup_lines(spark, data_dir)) == _rows(events.fact_lines(_kept(messages, 24)))


def test_copies_in_other_batches_are_dropped_after_restarts_too(spark, data_root, work_dir):
    messages = read_table(spark, f"{data_root}/sf0.001", "cdc_messages").where("value IS NOT NULL")
    later = [messages.withColumn("offset", F.col("offset") + 100_000 * i).withColumn("timestamp", F.col("timestamp") + F.expr(f"INTERVAL {h} HOURS"))
             for i, h in enumerate([0, 5, 9, 16])]
    folder, job = f"{work_dir}/topic", jobs.OrderLinesJob(f"{work_dir}/job")
    everything = later[0].unionByName(later[1]).unionByName(later[2]).unionByName(later[3]).persist()
    cuts = [r[0] for r in everything.selectExpr("explode(percentile_approx(unix_micros(timestamp), array(0.2, 0.5, 1.0), 10000))").collect()]
    low = 0
    for high in cuts:  # the stream in order, stopped and started again
        at = F.unix_micros("timestamp")
        everything.where((at > low) & (at <= (high if high != cuts[-1] else 2**62))).coalesce(1).write.mode("append").parquet(folder)
        jobs.await_all([job.start_lines(read_topic(spark, folder=folder, streaming=True), None, remember_hours=6)])
        low = high
    expected = _rows(events.fact_lines(_kept(everything, 6)))
    assert _rows(job.lines(spark)) == expected
    assert len(_rows(events.fact_lines(messages))) < len(expected) < len(_rows(events.fact_lines(everything)))


def _stuck(messages, days=3):
    """(order, status, since in microseconds) of each long stay, from all events at once."""
    rows = status_events(messages).collect()
    by_order: dict = {}
    for r in rows:
        if r["operation"]:
            by_order.setdefault(r["mongodb_id"], []).append(r)
    latest, limit, found = max(r["micros"] for r in rows), days * 86_400_000_000, set()
    for order, own in by_order.items():
        seen, status, since, alive = set(), None, None, False
        copies = sorted(own, key=lambda r: (r["read_micros"], r["partition"], r["offset"]))
        own = [r for r in copies if not (r["digest"] in seen or seen.add(r["digest"]))]
        for r in sorted(own, key=lambda r: (r["micros"], r["partition"], r["offset"])):
            if r["operation"] == "insert":
                alive = True
            if not alive:
                continue
            new = None if r["operation"] == "delete" else r["status"] or status
            if new != status:
                if status not in (None, *DONE) and r["micros"] - since > limit:
                    found.add((order, status, since))
                status, since = new, r["micros"]
            alive = r["operation"] != "delete"
        if status not in (None, *DONE) and latest - since > limit:
            found.add((order, status, since))
    return found


def test_one_alert_per_long_stay(spark, data_dir):
    alerts = streams.stuck_orders(spark, data_dir).select(
        "mongodb_id", "status", F.unix_micros("since"), F.unix_micros("alert_at") - F.unix_micros("since")).collect()
    expected = _stuck(read_table(spark, data_dir, "cdc_messages"))
    assert len(alerts) == len(expected) > 0 and {tuple(r)[:3] for r in alerts} == expected
    assert {r[3] for r in alerts} == {3 * 86_400_000_000}


def test_alerts_are_raised_once_over_stops_and_restarts(spark, data_root, work_dir):
    captured = F.coalesce(F.unix_micros(parse_utc_timestamp(F.get_json_object(F.col("value").cast("string"), "$.timestamp"))), F.lit(0))
    messages = read_table(spark, f"{data_root}/sf0.01", "cdc_messages").withColumn("captured", captured).persist()
    times = sorted(r[0] for r in messages.select("captured").collect())
    cuts, folder = [-1, times[len(times) // 3], times[2 * len(times) // 3], times[-1]], f"{work_dir}/topic"
    for low, high in zip(cuts, cuts[1:]):
        part = messages.where((F.col("captured") > low) & (F.col("captured") <= high)).drop("captured")
        part.coalesce(1).write.mode("append").parquet(folder)
        jobs.await_all([jobs.start_stuck_orders(read_topic(spark, folder=folder, streaming=True), work_dir, late="0 seconds", interval=None)])
    alerts = spark.read.parquet(f"{work_dir}/alerts").select("mongodb_id", "status", F.unix_micros("since")).collect()
    expected = _stuck(messages)
    assert len(alerts) == len(expected) and {tuple(r) for r in alerts} == expected


def _entries(query):
    """The largest number of state entries of a stream that has ended."""
    return max(x["stateOperators"][0]["numRowsTotal"] for x in query.recentProgress if x["stateOperators"])


def test_alerts_keep_many_orders_in_one_state_entry(spark, data_root, work_dir, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 5)
    messages = read_table(spark, f"{data_root}/sf0.001", "cdc_messages")
    messages.write.parquet(f"{work_dir}/topic")
    query = jobs.start_stuck_orders(read_topic(spark, folder=f"{work_dir}/topic", streaming=True), work_dir, late="0 seconds", interval=None)
    query.awaitTermination()
    assert 0 < _entries(query) <= 5
    alerts = spark.read.parquet(f"{work_dir}/alerts").select("mongodb_id", "status", F.unix_micros("since")).collect()
    assert sorted(map(tuple, alerts)) == sorted(_stuck(messages))


def test_recent_values_share_state_entries(spark, data_root, work_dir, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKETS", 5)
    messages = read_table(spark, f"{data_root}/sf0.001", "cdc_messages")
    messages.write.parquet(f"{work_dir}/topic")
    job = jobs.OrderLinesJob(f"{work_dir}/job")
    query = job.start_lines(read_topic(spark, folder=f"{work_dir}/topic", streaming=True), None, remember_hours=24)
    query.awaitTermination()
    assert 0 < _entries(query) <= 5
    assert _rows(job.lines(spark)) == _rows(events.fact_lines(_kept(messages, 24)))


def test_a_status_may_come_after_the_insert_and_end_with_a_delete():
    def event(at, operation, status=None):
        return [at, 0, at, operation, status, at, at]

    assert stays([event(1, "update", "OLD"), event(2, "insert"), event(3, "update", "NEW"), event(4, "insert", "NEW"), event(5, "update", "PAID"),
                  event(9, "delete"), event(10, "update", "PAID")]) == [["NEW", 3, 5], ["PAID", 5, 9]]
    assert stays([]) == []
