"""JSON jobs against plain-Python versions over the test tables and small made-up rows."""

from __future__ import annotations

import datetime
import json
from collections import Counter

from pyspark.sql import functions as F

from ordertide.functions.extended_json import normalize_extended_json
from ordertide.operators import capture, events, ingest
from ordertide.operators.current_state import order_current_state
from ordertide.plans import capture as capture_plans
from ordertide.plans import ingest as ingest_plans
from ordertide.plans import topic
from ordertide.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_same


def test_fact_lines_match_python(spark, data_dir):
    values = [r["value"] for r in read_table(spark, data_dir, "cdc_messages").select("value").collect()]
    expected = brute_force.fact_lines(values)
    actual = topic.fact_lines(spark, data_dir).drop("processed_at").collect()
    assert_same(actual, expected)


def test_dedup_fact_lines_drop_republished_values(spark, data_dir):
    messages = read_table(spark, data_dir, "cdc_messages").collect()
    distinct_values = {m["value"] for m in messages}
    expected = brute_force.fact_lines(distinct_values)
    actual = topic.dedup_fact_lines(spark, data_dir).drop("processed_at").collect()
    assert_same(actual, expected)


def test_malformed_and_decoded_split_every_message(spark, data_dir):
    messages = read_table(spark, data_dir, "cdc_messages").collect()
    bad = {(m["partition"], m["offset"]) for m in messages if brute_force.decode(m["value"]) is None}
    got = {(r["partition"], r["offset"]) for r in topic.malformed_events(spark, data_dir).collect()}
    assert got == bad
    decoded = topic.decode_events(spark, data_dir).count()
    assert decoded + len(got) == len(messages)


def test_operation_counts_match_python(spark, data_dir):
    events_ = [brute_force.decode(m["value"]) for m in read_table(spark, data_dir, "cdc_messages").collect()]
    events_ = [e for e in events_ if e is not None]
    counts = Counter(e.get("operation") for e in events_)
    docs = {}
    for e in events_:
        if e.get("document_key") is not None:
            docs.setdefault(e.get("operation"), set()).add(e["document_key"])
    expected = [(op, n, len(docs.get(op, ()))) for op, n in counts.items()]
    assert_same(topic.operation_counts(spark, data_dir).collect(), expected)


def test_normalize_made_up_documents(spark):
    # Made-up documents exercising every Extended JSON form and a look-alike string.
    docs = [
        '{"_id": {"$oid": "abc123"}, "note": "text {\\"$oid\\": \\"x\\"} here", '
        '"items": [{"when": {"$date": "2024-01-01T00:00:00Z"}}, {"when": {"$date": {"$numberLong": "1704131784596"}}}],'
        ' "nested": {"deep": [[{"$oid": "inner"}]]}, "n": 2.50, "z": null}',
        '{"at": {"$date": "2024-03-04T05:06:07.5Z"}, "empty": {}, "list": []}',
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    out = [r[0] for r in df.select(normalize_extended_json(F.col("doc"))).collect()]
    for raw, got in zip(docs, out):
        assert json.loads(got) == brute_force.normalize(json.loads(raw))
    assert '"n": 2.50' in out[0]


def test_normalize_document_matches_python(spark, data_dir):
    records = read_table(spark, data_dir, "change_records").where("fullDocument is not null").collect()
    expected = {r["resume_token"]: brute_force.normalize(json.loads(r["fullDocument"])) for r in records}
    got = {r["resume_token"]: json.loads(r["document"])
           for r in capture_plans.normalize_document(spark, data_dir).collect()}
    assert got == expected


def test_change_envelopes_are_complete(spark, data_dir):
    kept = capture.operation_filter(read_table(spark, data_dir, "change_records"))
    rows = {r["resume_token"]: r for r in kept.collect()}
    for env in capture.change_envelope(kept).collect():
        rec = rows[env["resume_token"]]
        value = json.loads(env["value"])
        op = rec["operationType"]
        assert value["operation"] == op
        assert value["database"] == "etl_db" and value["collection"] == "orders"
        key = rec["documentKey"]["_id"] if rec["documentKey"] else None
        assert value["document_key"] == brute_force.document_key(key)
        if op == "insert":
            assert set(value) == {"operation", "timestamp", "database", "collection", "document_key", "data"}
            assert value["data"] == brute_force.normalize(json.loads(rec["fullDocument"] or "{}"))
        elif op == "update":
            desc = rec["updateDescription"]
            fields = json.loads(desc["updatedFields"] or "{}") if desc else {}
            assert value["updated_fields"] == brute_force.normalize(fields)
            assert value["removed_fields"] == ((desc["removedFields"] or []) if desc else [])
            assert "data" not in value
        else:
            assert "data" in value and value["data"] is None


def test_order_file_validity_matches_strict_json(spark, data_dir):
    files = read_table(spark, data_dir, "order_files").collect()
    valid = {f["file_path"] for f in files if brute_force.strict_object(f["content"]) is not None}
    scanned = {r["file_path"] for r in ingest_plans.order_file_scan(spark, data_dir).collect()}
    rejected = {r["file_path"] for r in ingest_plans.rejected_order_files(spark, data_dir).collect()}
    assert scanned == valid
    assert rejected == {f["file_path"] for f in files} - valid


def test_ingested_documents_keep_fields_and_default_stamps(spark, data_dir):
    files = {f["file_path"]: f["content"] for f in read_table(spark, data_dir, "order_files").collect()}
    now = F.lit("2024-02-01 00:00:00").cast("timestamp")
    docs = ingest.documents(read_table(spark, data_dir, "order_files"), now).collect()
    for d in docs:
        original = json.loads(files[d["file_path"]])
        got = json.loads(d["document"])
        for key, value in original.items():
            assert got[key] == value
        for key in ("created_at", "updated_at"):
            if key not in original:
                assert got[key] == "2024-02-01T00:00:00.000000Z"
        assert got["_id"] == d["_id"]
        if original.get("_id") is None:
            assert len(d["_id"]) == 24


def test_current_state_matches_python_fold(spark, data_dir):
    records = read_table(spark, data_dir, "change_records").collect()
    expected = brute_force.current_state([r.asDict(recursive=True) for r in records])
    got = {r["document_key"]: (json.loads(r["document"]), r["last_token"])
           for r in order_current_state(read_table(spark, data_dir, "change_records")).collect()}
    assert got.keys() == expected.keys()
    for key, (doc, token) in expected.items():
        assert got[key][1] == token
        assert got[key][0] == doc


def test_fact_upsert_applies_later_changes(spark):
    # Made-up topic messages: one order inserted, updated twice and another deleted.
    def msg(offset, body):
        return (None, json.dumps(body).encode(), "orders-cdc", 0, offset,
                datetime.datetime(2024, 1, 1, 0, 0, offset), 0)

    base = {"operation": "insert", "timestamp": "2024-01-01T00:00:00", "database": "etl_db",
            "collection": "orders", "document_key": "a"}
    data = {"_id": "a", "order_id": 1, "user_id": 7, "amount": 10.0, "status": "NEW",
            "items": [{"product_id": 1, "product_name": "p", "quantity": 1, "price": 2.5},
                      {"product_id": 2, "product_name": "q", "quantity": 3, "price": 1.0}],
            "created_at": "2024-01-01 00:00:00", "updated_at": "2024-01-01 00:00:00"}
    rows = [
        msg(0, {**base, "data": data}),
        msg(1, {**base, "operation": "update", "timestamp": "2024-01-01T00:00:05",
                "updated_fields": {"status": "PAID", "items.0.quantity": 4}, "removed_fields": []}),
        msg(2, {**base, "operation": "update", "timestamp": "2024-01-01T00:00:06",
                "updated_fields": {"items.1.quantity": "9", "updated_at": "2024-01-02T00:00:00Z"},
                "removed_fields": []}),
        msg(3, {**base, "document_key": "b", "data": {**data, "_id": "b"}}),
        msg(4, {**base, "document_key": "b", "operation": "delete", "timestamp": "2024-01-01T00:00:09",
                "data": None}),
    ]
    from ordertide.operators.upserts import fact_upsert_changes
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    got = sorted(fact_upsert_changes(df).collect(), key=lambda r: r["item_index"])
    assert [r["mongodb_id"] for r in got] == ["a", "a"]
    assert [r["status"] for r in got] == ["PAID", "PAID"]
    assert [r["quantity"] for r in got] == [4, 3]
    assert [r["line_total"] for r in got] == [10.0, 3.0]
    assert str(got[0]["updated_at"]) == "2024-01-02 00:00:00"


def test_fact_lines_plan_is_narrow_and_jvm_only(spark, data_dir):
    plan = events.fact_lines(read_table(spark, data_dir, "cdc_messages"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert plan.count("from_json") <= 2


def test_fact_upsert_matches_python(spark, data_dir):
    from ordertide.operators.upserts import fact_upsert_changes

    messages = read_table(spark, data_dir, "cdc_messages")
    expected = brute_force.fact_upsert(messages.collect())
    assert_same(fact_upsert_changes(messages).collect(), expected)


def test_change_feed_to_lines_matches_python(spark, data_dir):
    records = read_table(spark, data_dir, "change_records")
    expected = brute_force.change_feed_lines(records.collect())
    assert_same(capture.change_feed_to_lines(records).drop("processed_at").collect(), expected)


def test_order_files_to_lines_matches_python(spark, data_dir):
    files = read_table(spark, data_dir, "order_files")
    now = datetime.datetime(2024, 2, 1)
    expected = brute_force.order_file_lines(files.collect(), now)
    got = ingest.order_files_to_lines(files, F.lit(now).cast("timestamp")).drop("processed_at").collect()
    assert_same(got, expected)


def test_state_table_upserts_in_pieces_equal_one_fold(spark, data_dir, work_dir):
    from ordertide.streaming.state_table import OrderStateTable

    records = read_table(spark, data_dir, "change_records")
    expected = brute_force.current_state([r.asDict(recursive=True) for r in records.collect()])
    # Test input split by feed time into three pieces, applied in order; the middle
    # piece is applied twice, as a replayed batch would be.
    bounds = records.agg(F.percentile_approx("cluster_time", [0.3, 0.6]).alias("q")).first()["q"]
    pieces = [records.where(F.col("cluster_time") < F.lit(bounds[0])),
              records.where((F.col("cluster_time") >= F.lit(bounds[0])) & (F.col("cluster_time") < F.lit(bounds[1]))),
              records.where(F.col("cluster_time") >= F.lit(bounds[1]))]
    table = OrderStateTable(spark, f"{work_dir}/state", documents_per_bucket=100)
    for piece in (pieces[0], pieces[1], pieces[1], pieces[2]):
        table.upsert(piece)
    got = {r["document_key"]: (json.loads(r["document"]), r["last_token"]) for r in table.view().collect()}
    assert got.keys() == expected.keys()
    for key, (doc, token) in expected.items():
        assert got[key] == (doc, token)


def test_insert_and_update_payloads_match_python(spark, data_dir):
    kept = capture.operation_filter(read_table(spark, data_dir, "change_records"))
    records = {r["resume_token"]: r for r in kept.collect()}
    for row in capture.insert_payload(kept).collect():
        full = records[row["resume_token"]]["fullDocument"]
        assert json.loads(row["data"]) == brute_force.normalize(json.loads(full or "{}"))
    for row in capture.update_payload(kept).collect():
        desc = records[row["resume_token"]]["updateDescription"]
        fields = brute_force.normalize(json.loads((desc["updatedFields"] if desc else None) or "{}"))
        got = row["updated_fields"]
        assert set(got) == set(fields)
        for key, value in fields.items():
            if value is None or isinstance(value, str):
                assert got[key] == value
            else:
                assert json.loads(got[key]) == value
        assert row["removed_fields"] == ((desc["removedFields"] or []) if desc else [])


def test_status_transitions_match_python(spark, data_dir):
    messages = read_table(spark, data_dir, "cdc_messages").collect()
    first = {}
    for m in messages:
        key = bytes(m["value"]) if m["value"] is not None else None
        pos = (m["timestamp"], m["partition"], m["offset"])
        if key not in first or pos < first[key][0]:
            first[key] = (pos, m)
    steps = {}
    for _, m in first.values():
        e = brute_force.decode(m["value"])
        if e is None or e.get("document_key") is None:
            continue
        ts = brute_force.parse_ts(e.get("timestamp"))
        if ts is None:
            continue
        if e.get("operation") == "insert":
            data = e.get("data") if isinstance(e.get("data"), dict) else {}
            value = brute_force.as_str(data.get("status"))
        elif e.get("operation") == "update" and isinstance(e.get("updated_fields"), dict) \
                and "status" in e["updated_fields"]:
            v = e["updated_fields"]["status"]
            value = v if v is None or isinstance(v, str) else json.dumps(v)
        else:
            continue
        value = value.strip(" ").upper() if value is not None else None
        steps.setdefault(e["document_key"], []).append(((ts, m["partition"], m["offset"]), value))
    counts, docs = Counter(), {}
    for key, seq in steps.items():
        seq.sort(key=lambda x: x[0])
        for (_, a), (_, b) in zip(seq, seq[1:]):
            if a is not None and a != b:
                counts[(a, b)] += 1
                docs.setdefault((a, b), set()).add(key)
    expected = [(a, b, n, len(docs[(a, b)])) for (a, b), n in counts.items()]
    assert_same(topic.status_transitions(spark, data_dir).collect(), expected)


def test_current_state_lines_match_python(spark, data_dir):
    from ordertide.plans import capture as plans_capture

    records = read_table(spark, data_dir, "change_records")
    docs = brute_force.current_state([r.asDict(recursive=True) for r in records.collect()])
    expected = []
    for doc, _ in docs.values():
        for _, item in brute_force._items_rows(doc):
            expected.append(brute_force.typed_line(doc, item, brute_force.parse_ts(doc.get("created_at")),
                                                   brute_force.parse_ts(doc.get("updated_at"))))
    got = plans_capture.current_state_lines(spark, data_dir).drop("processed_at").collect()
    assert_same(got, expected)
