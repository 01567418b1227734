"""The whole order flow in one run, with a count of every order at every hop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.events import decode_events
from ordertide.operators.warehouse import new_warehouse
from ordertide.plans.ingest import store_orders
from ordertide.session import new_run_dir
from ordertide.sources.change_feed import read_change_feed
from ordertide.sources.tables import read_table
from ordertide.sources.topic import read_topic
from ordertide.streaming import jobs


def order_flow_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order files to user summary through every store, to show that nothing is lost or repeated.

    One row per valid file with the counts of its document id: documents stored, insert
    messages published, lines landed and loaded, and the loaded spend.
    """
    root = new_run_dir(spark, "order_flow_trace")
    files = read_table(spark, data_dir, "order_files").select("file_path", "modified_at", "content")
    stored = store_orders(files, f"{root}/store").select("file_path", "_id")
    changes = read_change_feed(spark, "parquet", {"path": f"{root}/store/changes"})
    jobs.await_all([jobs.start_capture(changes, root, interval=None)])
    landing = jobs.OrderLinesJob(f"{root}/landing")
    landing.run(spark, read_topic(spark, folder=f"{root}/topic", streaming=True))
    warehouse = new_warehouse(spark, f"{root}/warehouse")
    warehouse.load(landing.lines(spark).select(F.col("_metadata.file_path").alias("file_path"), "*"))
    warehouse.refresh_summary()

    inserts = decode_events(spark.read.parquet(f"{root}/topic")).where("event.operation = 'insert'")
    hops = {"stored": spark.read.parquet(f"{root}/store/orders").select("_id"),
            "published": inserts.select(F.col("event.document_key").alias("_id")),
            "landed": landing.lines(spark).select(F.col("mongodb_id").alias("_id")),
            "loaded": warehouse.fact().select(F.col("mongodb_id").alias("_id"), "line_total")}
    seen = None
    for hop, rows in hops.items():
        rows = rows.withColumn("hop", F.lit(hop))
        seen = rows if seen is None else seen.unionByName(rows, allowMissingColumns=True)
    counts = seen.groupBy("_id").agg(*[F.count_if(F.col("hop") == hop).alias(hop) for hop in hops],
                                     F.sum("line_total").alias("spend"))
    return stored.join(counts, "_id", "left").select("file_path", *hops, "spend")
