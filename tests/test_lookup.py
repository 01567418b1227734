"""Lookups and counts that leave most of the fact table unread."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from ordertide.operators import clustering, facts
from ordertide.schemas import FACT_COLUMNS
from ordertide.sources.folders import read_landed_folder
from ordertide.sources.tables import read_table


def _rows_read(df):
    """The rows that the scans of ``df`` decode, and its result."""
    result, leaves = df.collect(), df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size())), result


def test_lookup_reads_a_small_share_and_finds_every_row(spark, data_root, work_dir):
    fact = facts.fact_table(read_table(spark, f"{data_root}/sf0.1", "order_lines")).persist()
    clustering.write_clustered(fact, f"{work_dir}/fact", files=8, part_bytes=100_000)
    ids = [r[0] for r in fact.groupBy("order_id").count().where("order_id IS NOT NULL").orderBy(F.xxhash64("order_id")).limit(3).collect()]
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan at hand is the one that runs
    try:
        read, found = _rows_read(clustering.order_lines_of(spark, f"{work_dir}/fact", [*ids, ids[0], None, -5]))
        by_user, _ = _rows_read(spark.read.parquet(f"{work_dir}/fact").where(F.col("user_id") == 77))
        everything, _ = _rows_read(spark.read.parquet(f"{work_dir}/fact").where("price > -1"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(found) == Counter(fact.where(F.col("order_id").isin(ids)).collect()) and found
    assert everything == fact.count() and read < everything / 5 and by_user < everything / 2
    assert clustering.order_lines_of(spark, f"{work_dir}/fact", [None]).isEmpty()


def test_clustering_keeps_every_row(spark, data_dir, work_dir):
    fact = facts.fact_table(read_table(spark, data_dir, "order_lines"))
    clustering.write_clustered(fact, f"{work_dir}/fact")
    assert Counter(spark.read.parquet(f"{work_dir}/fact").collect()) == Counter(fact.collect())
    clustering.write_clustered(fact.limit(0), f"{work_dir}/none")
    assert clustering.order_lines_of(spark, f"{work_dir}/none", [1]).isEmpty()


def test_row_counts_read_no_column(spark, data_dir, work_dir, capsys):
    read_table(spark, data_dir, "order_lines").drop("file_path").repartition(3).write.parquet(f"{work_dir}/lines")
    landed = read_landed_folder(spark, f"{work_dir}/lines")
    total, per_file = facts.fact_row_count(landed), landed.groupBy("file_path").count()
    for df in (total, per_file):
        df.explain()
        read = re.search("ReadSchema: struct<(.*?)>", capsys.readouterr().out)[1]
        assert not [c for c in FACT_COLUMNS if c in read]  # at most row numbers, which no file stores
    rows = len(landed.collect())
    assert total.first()[0] == rows == sum(r["count"] for r in per_file.collect())
