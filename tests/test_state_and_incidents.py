"""Array changes in the current state, and incidents in logs.  All orders and log lines are made up for the tests."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from ordertide.operators.current_state import order_current_state
from ordertide.operators.incidents import log_incidents
from ordertide.operators.order_history import order_history
from ordertide.schemas import CHANGE_RECORD_DDL
from ordertide.streaming.state_table import OrderStateTable

START = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)


def _record(number, key, operation, whole=None, fields=None, removed=None):
    change = {"updatedFields": json.dumps(fields or {}), "removedFields": removed or []} if operation == "update" else None
    return {"resume_token": f"{number:06d}", "cluster_time": START + datetime.timedelta(seconds=number), "operationType": operation,
            "ns": {"db": "etl_db", "coll": "orders"}, "documentKey": {"_id": json.dumps(key)},
            "fullDocument": None if whole is None else json.dumps(whole), "updateDescription": change}


def _random_history(seed, documents=25, steps=900):
    pick = random.Random(seed)
    paths = ["items", *(f"items.{i}" for i in range(6)), "items.1.tags", "items.1.tags.3", "items.4.qty", "note", "note.2", "items.²"]
    values = [1, None, [], [1, 2], {"qty": 2}, {"tags": [1]}, [{"tags": []}, {"tags": [5]}]]
    for n in range(steps):
        key, operation = f"o{pick.randrange(documents)}", pick.choices(["insert", "replace", "delete", "update"], [2, 1, 1, 20])[0]
        whole = {"items": pick.choice(values), "note": {}} if operation in ("insert", "replace") else None
        yield _record(n, key, operation, whole, {pick.choice(paths): pick.choice(values)}, pick.sample(paths, pick.randrange(2)))


def test_state_after_setting_and_removing_an_array_element(spark):
    records = [_record(1, "a", "insert", {"items": [1, 2]}), _record(2, "a", "update", fields={"items.4": 5}),
               _record(3, "a", "update", removed=["items.4"])]
    got = order_current_state(spark.createDataFrame(records, CHANGE_RECORD_DDL)).first()
    assert json.loads(got["document"]) == {"items": [1, 2, None, None, None]}


@pytest.mark.parametrize("seed", [1, 2])
def test_state_of_random_histories_equals_the_open_versions_for_any_cut(spark, work_dir, seed):
    records = list(_random_history(seed))
    table = spark.createDataFrame(records, CHANGE_RECORD_DDL)
    versions = order_history(table).where("valid_to IS NULL").collect()
    expected = {r["document_key"]: json.loads(r["document"]) for r in versions}
    assert len(expected) > 10
    assert {r["document_key"]: json.loads(r["document"]) for r in order_current_state(table).collect()} == expected
    state, cut = OrderStateTable(spark, f"{work_dir}/state"), random.Random(seed).randrange(200, 700)
    for part in (records[:cut], records[cut:]):
        state.upsert(spark.createDataFrame(part, CHANGE_RECORD_DDL))
    assert {r["document_key"]: json.loads(r["document"]) for r in state.view().collect()} == expected


def test_incidents_end_after_the_gap(spark):
    def line(service, seconds, text="an Error"):
        return service, None if seconds is None else START + datetime.timedelta(seconds=seconds), text

    rows = [line("a", 0), line("a", 1800), line("a", 1800), line("a", 3600.000001, "it FAILED"), line("a", None), line("a", 900, "started"),
            line("b", 3600), line("c", 3600.000001), line("d", 7200.000002), line("e", -1800), line("f", 99999, "error"), line("", 5)]
    logs = spark.createDataFrame(rows, "service string, logged_at timestamp, line string")
    got = {(r["service"], round(r["started_at"].timestamp() - START.timestamp())): (r["lines"], r["also_failing"])
           for r in log_incidents(logs).collect()}
    assert got["a", 0] == (3, ["", "b", "e"]) and got["a", 3600] == (1, ["b", "c"]) and got["f", 99999] == (1, [])
    assert got["e", -1800] == (1, ["a"]) and len(got) == 8
    assert log_incidents(logs.limit(0)).count() == 0
