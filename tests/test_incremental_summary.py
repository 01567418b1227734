"""The user summary that follows the loads, against one rebuilt in full."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from ordertide.operators import facts
from ordertide.operators.summary_upkeep import SummaryUpkeep
from ordertide.operators.warehouse import new_warehouse, pending_files
from ordertide.plans import lines
from ordertide.schemas import LANDED_DDL
from ordertide.sources.tables import read_table


def _rounded(summary):
    return sorted(((r["user_id"], r["total_orders"], None if r["total_amount"] is None else round(r["total_amount"], 4),
                    r["total_items"], r["last_order_date"]) for r in summary.collect()), key=str)


def _landed(spark, pick, files):
    """Made-up landed lines: few users and orders, so that loads touch them again."""
    rows = []
    for file in files:
        for _ in range(pick.randrange(1, 12)):
            quantity = pick.choice([None, 1, 2, 3])
            at = datetime(2024, pick.randrange(1, 7), pick.randrange(1, 28), tzinfo=timezone.utc)
            rows.append((f"/lines/{file}.parquet", "m", pick.choice([None, 1, 2, 3, 4, 5]), pick.choice([None, 1, 2, 3, 4]), 1.0, "NEW", 7, "p",
                         quantity, 0.1, None if quantity is None else quantity * 0.1, pick.choice([None, at]), at, at))
    return spark.createDataFrame(rows, LANDED_DDL)


def test_summary_equals_a_full_rebuild_after_every_load(spark, work_dir, monkeypatch):
    pick = random.Random(8)
    wh = new_warehouse(spark, work_dir)
    upkeep = SummaryUpkeep(wh, fold_every=3)
    landed = _landed(spark, pick, range(14))
    for step in range(7):
        own = landed.where(F.col("file_path").isin([f"/lines/{i}.parquet" for i in (2 * step, 2 * step + 1)]))
        loaded = wh.load(own)
        if step == 2:  # an update that breaks off before it is committed is done again
            write = wh.write_batch

            def breaks(df, table, name):
                if table == upkeep.loads:
                    raise RuntimeError("lost")
                write(df, table, name)

            monkeypatch.setattr(wh, "write_batch", breaks)
            with pytest.raises(RuntimeError):
                upkeep.update()
            monkeypatch.setattr(wh, "write_batch", write)
        if step == 4:
            upkeep = SummaryUpkeep(wh, fold_every=3)  # a new process
        changed = upkeep.update()
        expected = _rounded(facts.user_summary(wh.fact()))
        users = {r["user_id"] for r in loaded.select("user_id").distinct().collect()}
        assert _rounded(wh.summary()) == expected
        assert _rounded(changed) == [x for x in expected if x[0] in users]
        assert upkeep.update().isEmpty()
    wh.rebuild(landed)
    upkeep = SummaryUpkeep(wh)
    upkeep.update()
    assert _rounded(wh.summary()) == _rounded(facts.user_summary(wh.fact()))


def test_an_update_reads_only_users_and_orders_of_earlier_loads(spark, work_dir):
    pick = random.Random(3)
    wh = new_warehouse(spark, work_dir)
    upkeep = SummaryUpkeep(wh)
    wh.load(_landed(spark, pick, range(4)))
    upkeep.update()
    first = spark.table(upkeep.partials).drop("load_batch")
    bare = first.select("user_id", "order_id", *[F.lit(None).cast(first.schema[x].dataType).alias(x) for x in first.columns[2:]])
    wh.write_batch(bare.checkpoint(eager=True), upkeep.partials, f"{1:012d}")
    wh.load(_landed(spark, pick, range(4, 8)))
    upkeep.update()
    assert _rounded(wh.summary()) == _rounded(facts.user_summary(wh.fact()))


def test_file_and_load_names_are_sent_to_the_rows(spark, work_dir, capsys):
    wh = new_warehouse(spark, work_dir)
    landed = _landed(spark, random.Random(4), range(3))
    wh.load(landed, staged=landed.select("file_path"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the names were taken from a large table
    try:
        wh.fact(wh.load_batches()).explain()
        pending_files(landed, wh.ledger()).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plans = capsys.readouterr().out.split("== Physical Plan ==")[1:]
    assert len(plans) == 2 and all("BroadcastHashJoin" in x for x in plans)


def test_monthly_loads_end_in_the_summary_of_everything(spark, data_dir):
    changes = lines.incremental_summary(spark, data_dir).persist()
    landed, ledger = read_table(spark, data_dir, "order_lines"), read_table(spark, data_dir, "load_ledger")
    everything = landed.where("file_path LIKE '%.parquet'")
    last = changes.groupBy("user_id").agg(F.max_by(F.struct("total_orders", "total_amount", "total_items", "last_order_date"),
                                                   "load_month").alias("s")).select("user_id", "s.*")
    touched = everything.join(ledger, "file_path", "left_anti").select(F.col("user_id").alias("u")).distinct()
    expected = facts.user_summary(everything).join(touched, F.col("user_id").eqNullSafe(F.col("u")), "left_semi")
    assert _rounded(last) == _rounded(expected)
    assert changes.count() == changes.select("load_month", "user_id").distinct().count()
