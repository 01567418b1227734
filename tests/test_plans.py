"""Physical plans: where the shuffles are, what reaches the scan and what never runs in Python."""

from __future__ import annotations

import re

from ordertide.operators import events, facts, warehouse
from ordertide.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_user_summary_shuffles_first_on_user_and_order(spark, data_root):
    plan = _plan(facts.user_summary(read_table(spark, f"{data_root}/sf0.01", "order_lines")))
    # The distinct count groups by (user, order) before grouping by user, so a user with
    # a large share of the orders is spread over many tasks; sums are combined map-side.
    assert re.search(r"hashpartitioning\(user_id#\d+L, order_id#\d+L", plan)
    assert "partial_sum" in plan
    assert "EvalPython" not in plan


def test_batch_preview_limits_rows_before_the_shuffle(spark, data_root):
    plan = _plan(facts.batch_preview(read_table(spark, f"{data_root}/sf0.01", "order_lines")))
    exchange_at = plan.index("Exchange hashpartitioning(processed_at")
    assert "WindowGroupLimit" in plan[exchange_at:]


def test_scans_read_only_the_columns_they_need(spark, data_root):
    plan = _plan(events.fact_lines(read_table(spark, f"{data_root}/sf0.01", "cdc_messages")))
    assert "ReadSchema: struct<value:binary>" in plan
    plan = _plan(warehouse.pending_files(read_table(spark, f"{data_root}/sf0.01", "order_lines"),
                                         read_table(spark, f"{data_root}/sf0.01", "load_ledger")))
    assert "ReadSchema: struct<file_path:string>" in plan
    assert "EndsWith(file_path" in plan


def test_product_names_are_combined_before_the_shuffle(spark, data_root):
    plan = _plan(facts.product_name_variants(read_table(spark, f"{data_root}/sf0.01", "order_lines")))
    assert "partial_collect_set" in plan
