"""Loads into a warehouse outside the catalog.  Texts and failures are made up for the tests."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

import pytest

from ordertide.operators import facts
from ordertide.operators.external import ExternalTarget, ExternalWarehouse
from ordertide.operators.warehouse import new_warehouse
from ordertide.schemas import FACT_COLUMNS, LANDED_DDL
from tests.compare import assert_same

TEXTS = [None, "", " ", "null", '"quoted", \\ and\r\nbroken\n', "Grüße 梦 😀", "a\tb ", "'", "\\N"]


def _landed(spark):
    at = datetime(2024, 3, 4, 5, 6, 7, 123456, tzinfo=timezone.utc)
    return spark.createDataFrame([(f"/l/{i % 4}.parquet", text, 2**40 + i, i % 3, 0.1 + 0.2, text, 1, text, 2, 1e-7 / 3, 1.7976931348623157e308 / (i + 3), at,
                                   None, at) for i, text in enumerate(TEXTS * 2)], LANDED_DDL)


@pytest.mark.parametrize("target_format", ["parquet", "orc", "json", "csv"])
def test_values_come_back_equal_from_any_format(spark, work_dir, target_format):
    landed = _landed(spark)
    wh = ExternalWarehouse(ExternalTarget(spark, target_format, {"path": f"{work_dir}/out"}), new_warehouse(spark, work_dir), "facts", "sums")
    for _ in range(2):  # a second run adds nothing
        wh.load(landed)
        assert Counter(wh.fact().collect()) == Counter(landed.select(*FACT_COLUMNS).collect())
    assert_same(wh.summary().drop("computed_at", "total_amount").collect(), facts.user_summary(landed).drop("computed_at", "total_amount").collect())
    spent = {r["user_id"]: r["total_amount"] for r in wh.summary().collect()}
    assert spent == pytest.approx({r["user_id"]: r["total_amount"] for r in facts.user_summary(landed).collect()})


def test_a_file_that_fails_stays_pending_and_stops_no_other(spark, work_dir, monkeypatch):
    landed, target = _landed(spark), ExternalTarget(spark, "parquet", {"path": f"{work_dir}/out"})
    wh, append = ExternalWarehouse(target, new_warehouse(spark, work_dir)), target.append
    bad = {r["order_id"] for r in landed.where("file_path = '/l/2.parquet'").collect()}

    def refuses(df, table):
        append(df, table)  # what it wrote before it failed must not count
        if table == "orders_fact" and bad & {r["order_id"] for r in df.collect()}:
            raise OSError("refused")

    monkeypatch.setattr(target, "append", refuses)
    wh.load(landed)
    good = landed.where("file_path <> '/l/2.parquet'").select(*FACT_COLUMNS)
    assert Counter(wh.fact().collect()) == Counter(good.collect())
    assert {r["file_path"] for r in wh.ledger.ledger().collect()} == {"/l/0.parquet", "/l/1.parquet", "/l/3.parquet"}
    monkeypatch.setattr(target, "append", append)
    wh.load(landed)
    assert wh.fact().count() == landed.count()


def test_nothing_pending_gives_no_rows(spark, work_dir):
    wh = ExternalWarehouse(ExternalTarget(spark, "parquet", {"path": f"{work_dir}/out"}), new_warehouse(spark, work_dir))
    wh.load(_landed(spark).limit(0))
    assert wh.fact().isEmpty()
