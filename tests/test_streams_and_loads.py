"""Streaming and loading behaviour: stream equals batch, restarts, idempotent loads."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ordertide.operators import events, facts, logs, upserts, warehouse
from ordertide.operators.warehouse import new_warehouse
from ordertide.plans.lines import backfill
from ordertide.schemas import FACT_COLUMNS, LANDED_DDL
from ordertide.sources.tables import read_table
from ordertide.sources.topic import read_topic
from ordertide.streaming import jobs
from tests.compare import assert_same


def _split_topic(spark, data_dir, folder, parts=4):
    """Write the topic table as several files, so a stream sees several batches."""
    (read_table(spark, data_dir, "cdc_messages").repartition(parts)
     .write.mode("overwrite").parquet(folder))
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _stream(spark, folder):
    return read_topic(spark, folder=folder, streaming=True, max_files_per_trigger=1)


def test_stream_equals_batch_and_restart_adds_nothing(spark, data_dir, work_dir):
    all_files = f"{work_dir}/all"
    names = _split_topic(spark, data_dir, all_files)
    source = f"{work_dir}/source"
    os.makedirs(source)
    for name in names[:2]:
        os.link(f"{all_files}/{name}", f"{source}/{name}")
    job = jobs.OrderLinesJob(f"{work_dir}/job")
    job.run(spark, _stream(spark, source))
    first = job.lines(spark).count()
    for name in names[2:]:
        os.link(f"{all_files}/{name}", f"{source}/{name}")
    job.run(spark, _stream(spark, source))
    landed = job.lines(spark)
    expected = events.fact_lines(read_table(spark, data_dir, "cdc_messages")).drop("processed_at")
    assert_same(landed.drop("processed_at").collect(), expected.collect())
    assert first < landed.count()
    files_before = sorted(os.listdir(job.lines_dir))
    job.run(spark, _stream(spark, source))
    assert sorted(os.listdir(job.lines_dir)) == files_before
    assert landed.count() == spark.read.parquet(job.lines_dir).count()
    # Every landed batch has one statistics row, matching the batch job over the landed rows.
    assert_same(job.stats(spark).collect(), facts.batch_stats(landed).collect())
    # Undecodable messages are quarantined, never landed.
    bad = events.malformed_events(read_table(spark, data_dir, "cdc_messages")).select("partition", "offset")
    assert_same(job.quarantine(spark).select("partition", "offset").collect(), bad.collect())


def test_running_user_totals_equal_batch_totals(spark, data_dir, work_dir):
    _split_topic(spark, data_dir, f"{work_dir}/source")
    jobs.await_all([jobs.start_user_totals(_stream(spark, f"{work_dir}/source"), f"{work_dir}/job", interval=None)])
    got = jobs.user_totals_view(spark, f"{work_dir}/job")
    rows = events.fact_lines(read_table(spark, data_dir, "cdc_messages"))
    expected = rows.groupBy("user_id").agg(
        F.count(F.lit(1)), F.sum("line_total"), F.sum("quantity").cast("bigint"), F.max("created_at"))
    assert_same(got.collect(), expected.collect())


def test_net_spend_does_not_depend_on_batches_or_order(spark, data_dir, work_dir):
    messages = read_table(spark, data_dir, "cdc_messages")
    folder = f"{work_dir}/topic"
    # The events of an order are spread over the batches, and one batch comes twice.
    for part in (2, 1, 0, 2):
        messages.where(F.pmod(F.xxhash64("value"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folder)
    log = jobs._net_spend_log(f"{work_dir}/job")
    log.every = 2
    stream = spark.readStream.schema(messages.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    for number, part in enumerate((2, 1, 0, 2)):
        batch = messages.where(F.pmod(F.xxhash64("value"), F.lit(3)) == part)
        log.append(upserts.once_per_value(upserts.stated_facts(batch)), number)
    expected = facts.user_summary(upserts.fact_upsert_changes(messages)).drop("computed_at").collect()
    assert_same(jobs.net_spend_view(spark, f"{work_dir}/job").collect(), expected)
    jobs.await_all([jobs.start_net_spend(stream, f"{work_dir}/streamed", interval=None)])
    jobs.await_all([jobs.start_net_spend(stream, f"{work_dir}/streamed", interval=None)])
    assert_same(jobs.net_spend_view(spark, f"{work_dir}/streamed").collect(), expected)


def test_distinct_estimates_within_five_percent(spark, data_dir, work_dir):
    _split_topic(spark, data_dir, f"{work_dir}/source")
    jobs.await_all([jobs.start_distinct_estimates(_stream(spark, f"{work_dir}/source"), f"{work_dir}/job",
                                                  interval=None)])
    got = jobs.distinct_estimates_view(spark, f"{work_dir}/job").first()
    rows = events.fact_lines(read_table(spark, data_dir, "cdc_messages"))
    exact = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("order_id").alias("orders"),
                     F.countDistinct("mongodb_id").alias("documents"),
                     F.countDistinct("product_id").alias("products"), F.countDistinct("user_id").alias("users")).first()
    assert got["fact_rows"] == exact["n"]
    for name in ("orders", "documents", "products", "users"):
        assert abs(got[name] - exact[name]) <= 0.05 * exact[name]


def test_load_is_idempotent_and_backfill_refreshes_summary(spark, data_dir, work_dir):
    landed = read_table(spark, data_dir, "order_lines")
    ledger = read_table(spark, data_dir, "load_ledger")
    wh = new_warehouse(spark, f"{work_dir}/wh")
    wh.seed_ledger(ledger)
    pending = warehouse.pending_files(landed, ledger).collect()
    appended = wh.load(landed)
    expected = (landed.where(F.col("file_path").endswith(".parquet"))
                .join(ledger.select("file_path"), "file_path", "left_anti").select(*FACT_COLUMNS))
    assert_same(appended.collect(), expected.collect())
    assert wh.ledger().count() == ledger.count() + len(pending)
    assert wh.load(landed).count() == 0
    assert backfill(wh, landed).count() == 0


def test_monitor_load_equals_batch_load(spark, data_dir, work_dir):
    wh = new_warehouse(spark, f"{work_dir}/wh")
    wh.seed_ledger(read_table(spark, data_dir, "load_ledger"))
    stream = (spark.readStream.schema(LANDED_DDL).option("pathGlobFilter", "order_lines*.parquet")
              .parquet(data_dir))
    jobs.await_all([jobs.start_monitor_load(stream, wh, f"{work_dir}/job", interval=None)])
    jobs.await_all([jobs.start_monitor_load(stream, wh, f"{work_dir}/job", interval=None)])
    landed = read_table(spark, data_dir, "order_lines")
    expected = (landed.where(F.col("file_path").endswith(".parquet"))
                .join(read_table(spark, data_dir, "load_ledger").select("file_path"), "file_path", "left_anti")
                .select(*FACT_COLUMNS))
    assert_same(wh.fact().collect(), expected.collect())


def test_triage_rules_on_made_up_lines(spark):
    # Made-up service names and log lines covering rule order and include/exclude clashes.
    rows = [("kafka-cdc-bridge", "broker started"), ("kafka-cdc-bridge", "Downloading topic list"),
            ("Spark-History", "job completed"), ("spark-stream", "Successful fetch of jar x"),
            ("spark-stream", "BATCH 3 done"), ("mongo-1", ""), ("bq-loader", "rows loaded"),
            ("bigquery-sync", "nothing here")]
    df = spark.createDataFrame(rows, "service string, line string").withColumn("logged_at", F.current_timestamp())
    got = {(r["service"], r["line"]): r["rule"] for r in logs.log_triage(df).collect()}
    assert got == {("kafka-cdc-bridge", "broker started"): "kafka", ("Spark-History", "job completed"): "default",
                   ("spark-stream", "BATCH 3 done"): "spark", ("bq-loader", "rows loaded"): "bq"}


def test_capture_stream_publishes_each_kept_record_once(spark, data_dir, work_dir):
    from ordertide.operators import capture
    from ordertide.schemas import CHANGE_RECORD_DDL
    from ordertide.sources.tables import read_table_stream

    records = read_table_stream(spark, data_dir, "change_records", CHANGE_RECORD_DDL)
    jobs.await_all([jobs.start_capture(records, work_dir, interval=None)])
    jobs.await_all([jobs.start_capture(records, work_dir, interval=None)])
    published = spark.read.parquet(f"{work_dir}/topic")
    kept = capture.operation_filter(read_table(spark, data_dir, "change_records"))
    assert sorted(r[0] for r in published.select("resume_token").collect()) == sorted(
        r[0] for r in kept.select("resume_token").collect())
    assert published.where("key is not null").count() == 0


def test_summary_refresh_switches_to_a_complete_new_version(spark, data_dir, work_dir):
    fact = facts.fact_table(read_table(spark, data_dir, "order_lines"))
    wh = new_warehouse(spark, f"{work_dir}/wh")
    first = wh.refresh_summary(fact).drop("computed_at").collect()
    second = wh.refresh_summary(fact).drop("computed_at").collect()
    assert_same(first, second)
    assert [r["user_id"] for r in first] == [r["user_id"] for r in facts.user_summary(fact).collect()]
    assert wh.list_tables().where("tableName = 'orders_summary'").count() == 1


def test_staged_export_copies_every_pending_row(spark, data_dir, work_dir):
    landed = read_table(spark, data_dir, "order_lines")
    ledger = read_table(spark, data_dir, "load_ledger")
    staged = warehouse.stage_pending(landed, ledger, f"{work_dir}/staging").collect()
    pending = {r["file_path"]: r["rows"] for r in warehouse.pending_files(landed, ledger).collect()}
    assert {r["file_path"]: r["rows"] for r in staged} == pending
    assert all(r["staged_name"] == "orders/" + r["file_path"].rsplit("/", 1)[-1] for r in staged)


def test_progress_counters_match_python(spark, data_dir):
    from ordertide.plans import topic
    from tests import brute_force

    messages = read_table(spark, data_dir, "cdc_messages").collect()
    landed = read_table(spark, data_dir, "order_lines").collect()
    got = topic.progress_counters(spark, data_dir).first()
    assert got["events_captured"] == len(messages)
    assert got["events_decoded"] == sum(brute_force.decode(m["value"]) is not None for m in messages)
    assert got["batches_processed"] == len({r["processed_at"] for r in landed})
    assert got["rows_landed"] == len(landed)


def test_restart_after_failure_between_write_and_commit(spark, data_dir, work_dir):
    names = _split_topic(spark, data_dir, f"{work_dir}/source")
    job = jobs.OrderLinesJob(f"{work_dir}/job")
    job.run(spark, _stream(spark, f"{work_dir}/source"))
    files_before = sorted(f for f in os.listdir(job.lines_dir) if f.endswith(".parquet"))
    # Simulate a failure after the last batch was written but before Spark recorded it:
    # the test removes the last commit of the lines query, so the restart replays it.
    commits = f"{job.checkpoints}/lines/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())

    def forget_last_commit():
        for name in (str(last), f".{last}.crc"):
            if os.path.exists(f"{commits}/{name}"):
                os.remove(f"{commits}/{name}")

    forget_last_commit()
    job.run(spark, _stream(spark, f"{work_dir}/source"))
    assert sorted(f for f in os.listdir(job.lines_dir) if f.endswith(".parquet")) == files_before
    # A replay that also lost its marker finds its files in place and adds none.
    os.remove(f"{job.lines_dir}/_batches/{last:012d}")
    forget_last_commit()
    job.run(spark, _stream(spark, f"{work_dir}/source"))
    assert sorted(f for f in os.listdir(job.lines_dir) if f.endswith(".parquet")) == files_before
    expected = events.fact_lines(read_table(spark, data_dir, "cdc_messages")).drop("processed_at")
    assert_same(job.lines(spark).drop("processed_at").collect(), expected.collect())
    assert len(names) == 4


def test_published_messages_are_the_envelopes_each_once(spark, data_dir):
    import json

    from ordertide.operators import capture
    from ordertide.plans import streams

    published = streams.event_publish(spark, data_dir).collect()
    assert all(m["key"] is None for m in published)
    kept = capture.change_envelope(capture.operation_filter(read_table(spark, data_dir, "change_records")))

    def without_time(text):
        value = json.loads(text)
        value.pop("timestamp")
        return json.dumps(value, sort_keys=True)

    got = sorted(without_time(bytes(m["value"]).decode("utf-8")) for m in published)
    want = sorted(without_time(r["value"]) for r in kept.collect())
    assert got == want


def test_load_latency_matches_python(spark, data_dir):
    from ordertide.plans import lines as line_plans

    landed = read_table(spark, data_dir, "order_lines").collect()
    ledger = read_table(spark, data_dir, "load_ledger").collect()
    landed_at, loaded_at = {}, {}
    for r in landed:
        landed_at[r["file_path"]] = max(landed_at.get(r["file_path"], r["processed_at"]), r["processed_at"])
    for r in ledger:
        loaded_at[r["file_path"]] = min(loaded_at.get(r["file_path"], r["loaded_at"]), r["loaded_at"])
    per_day = {}
    for path, t in landed_at.items():
        if path in loaded_at:
            per_day.setdefault(t.date(), []).append((loaded_at[path] - t).total_seconds())
    got = {r["day"]: r for r in line_plans.load_latency(spark, data_dir).collect()}
    assert set(got) == set(per_day)
    for day, delays in per_day.items():
        row = got[day]
        assert row["files"] == len(delays)
        assert abs(row["max_delay"] - max(delays)) < 1e-6
        for q, name in ((0.5, "p50_delay"), (0.9, "p90_delay")):
            share = sum(d <= row[name] + 1e-9 for d in delays) / len(delays)
            assert share >= q


def test_state_table_stream_equals_one_fold(spark, data_dir, work_dir):
    import json

    from ordertide.schemas import CHANGE_RECORD_DDL
    from ordertide.streaming.state_table import OrderStateTable
    from tests import brute_force

    records = read_table(spark, data_dir, "change_records")
    # Test input: the feed written as three files in feed-time order, one per micro-batch.
    bounds = records.agg(F.percentile_approx("cluster_time", [0.33, 0.66]).alias("q")).first()["q"]
    parts = [records.where(F.col("cluster_time") < F.lit(bounds[0])),
             records.where((F.col("cluster_time") >= F.lit(bounds[0])) & (F.col("cluster_time") < F.lit(bounds[1]))),
             records.where(F.col("cluster_time") >= F.lit(bounds[1]))]
    source = f"{work_dir}/feed"
    os.makedirs(source)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{work_dir}/part{i}")
        name = next(n for n in os.listdir(f"{work_dir}/part{i}") if n.endswith(".parquet"))
        os.link(f"{work_dir}/part{i}/{name}", f"{source}/{i:02d}-{name}")
    stream = spark.readStream.schema(CHANGE_RECORD_DDL).option("maxFilesPerTrigger", 1).parquet(source)
    table = OrderStateTable(spark, f"{work_dir}/state", documents_per_bucket=100)
    query = table.start(stream, f"{work_dir}/ckpt", interval=None)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    expected = brute_force.current_state([r.asDict(recursive=True) for r in records.collect()])
    got = {r["document_key"]: (json.loads(r["document"]), r["last_token"]) for r in table.view().collect()}
    assert got == expected
