"""Keeping orders_summary up to date load by load, without reading the whole fact table again.

Each load leaves one partial result per user and order: spend, items and latest order time.
A load's sums are added to the summary rows of its users, and those orders are counted that no
earlier partial result of the user names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.timestamps import run_time
from ordertide.operators.warehouse import Warehouse
from ordertide.schemas import SUMMARY_DDL

PARTIAL_DDL = "user_id BIGINT, order_id BIGINT, line_total DOUBLE, quantity BIGINT, created_at TIMESTAMP"
_SUMMARY = ["total_orders", "total_amount", "total_items", "last_order_date", "computed_at"]


def partial_results(rows: DataFrame) -> DataFrame:
    """One row per user and order from fact rows or from earlier partial results."""
    return (rows.groupBy("user_id", "order_id")
            .agg(F.sum("line_total").alias("line_total"), F.sum(F.col("quantity").cast("long")).alias("quantity"),
                 F.max("created_at").alias("created_at")))


def summary_of(partials: DataFrame, now: Column | None = None) -> DataFrame:
    """The user summary from partial results; several of one order count as one order."""
    return (partials.groupBy("user_id")
            .agg(F.countDistinct("order_id").alias("total_orders"), F.sum("line_total").alias("total_amount"),
                 F.sum("quantity").alias("total_items"), F.max("created_at").alias("last_order_date"))
            .withColumn("computed_at", run_time(now)))


class SummaryUpkeep:
    """``orders_summary`` of a warehouse as a view that follows its loads.

    Update number n writes three partitions named n: the partial results of the loads it
    covers (``user_orders``), the new summary rows of their users (``summary_rows``) and, last, the
    names of the loads (``summarised_loads``), which commit it.  An update that broke off is
    done again under the same number.  The view shows each user's newest row.  After
    ``fold_every`` updates, and after a rebuild of the fact table, one update covers
    everything; the partitions before it leave the tables, and their files stay.
    """

    def __init__(self, warehouse: Warehouse, fold_every: int = 50):
        self.warehouse, self.spark, self.fold_every = warehouse, warehouse.spark, fold_every
        self.partials, self.rows, self.loads = (
            warehouse.batch_table(name, ddl) for name, ddl in
            (("user_orders", PARTIAL_DDL), ("summary_rows", SUMMARY_DDL), ("summarised_loads", "loaded STRING")))
        newest = f"max_by(struct({', '.join(_SUMMARY)}), load_batch)"
        warehouse.publish_view("orders_summary", f"SELECT user_id, newest.* FROM (SELECT user_id, {newest} AS newest "
                                                 f"FROM {self.rows} GROUP BY user_id)")

    def update(self, now: Column | None = None) -> DataFrame:
        """Bring the summary up to date with all loads; returns the new rows of the users that they touch.

        Work follows the new loads' rows, and the users and orders of earlier partial results,
        which are compared with the new ones.  Without new loads nothing changes and no row is returned.
        """
        self._forget_folded()
        covered = self.spark.table(self.loads)
        last = int(covered.agg(F.max("load_batch")).first()[0] or 0)
        loads = self.warehouse.load_batches().select(F.col("load_batch").alias("loaded")).checkpoint(eager=True)
        new = loads.join(covered, "loaded", "left_anti").checkpoint(eager=True)
        if not covered.where("loaded IS NOT NULL").join(loads, "loaded", "left_anti").isEmpty():  # the fact table was rebuilt
            return self._cover_all(last + 1, partial_results(self.warehouse.fact()), loads, now)
        if new.isEmpty():
            return self.spark.createDataFrame([], SUMMARY_DDL)
        name = f"{last + 1:012d}"
        rows = self.warehouse.fact(new.select(F.col("loaded").alias("load_batch")))
        self.warehouse.write_batch(partial_results(rows), self.partials, name)
        self.warehouse.write_batch(self._followed(name, now).checkpoint(eager=True), self.rows, name)
        self.warehouse.write_batch(new.select("loaded"), self.loads, name)
        if covered.select("load_batch").distinct().count() >= self.fold_every:
            partials = self.spark.table(self.partials).where(F.col("load_batch") <= name)
            self._cover_all(last + 2, partial_results(partials), loads, now)
        return self.warehouse.read_batch(self.rows, name)

    def _followed(self, name: str, now: Column | None) -> DataFrame:
        """The new summary rows of the users in update ``name``: their rows so far and what its partial results add.

        Of earlier partial results only the users and orders are read, to count each order once.
        """
        own = self.warehouse.read_batch(self.partials, name)
        stored = self.spark.table(self.partials).where(F.col("load_batch") < name).select(
            F.col("user_id").alias("user"), F.col("order_id").alias("order"))
        first_seen = own.select("user_id", "order_id").where("order_id IS NOT NULL").join(
            stored, F.col("user_id").eqNullSafe(F.col("user")) & (F.col("order_id") == F.col("order")), "left_anti")
        added = summary_of(own, now).withColumn("total_orders", F.lit(0).cast("long"))
        so_far = (self.spark.table(self.rows).where(F.col("load_batch") < name).groupBy("user_id")
                  .agg(F.max_by(F.struct(*_SUMMARY), "load_batch").alias("newest")).select("user_id", "newest.*")
                  .join(added.select(F.col("user_id").alias("user")), F.col("user_id").eqNullSafe(F.col("user")), "left_semi"))
        parts = added.unionByName(so_far).unionByName(
            first_seen.groupBy("user_id").agg(F.count("order_id").alias("total_orders")), allowMissingColumns=True)
        return (parts.groupBy("user_id")
                .agg(F.sum("total_orders").alias("total_orders"), F.sum("total_amount").alias("total_amount"),
                     F.sum("total_items").alias("total_items"), F.max("last_order_date").alias("last_order_date"))
                .withColumn("computed_at", run_time(now)))

    def _cover_all(self, number: int, partials: DataFrame, loads: DataFrame, now: Column | None) -> DataFrame:
        """One update that takes the place of all before it; a null load marks it."""
        name = f"{number:012d}"
        self.warehouse.write_batch(partials.checkpoint(eager=True), self.partials, name)
        self.warehouse.write_batch(summary_of(self.warehouse.read_batch(self.partials, name), now), self.rows, name)
        self.warehouse.write_batch(loads.unionByName(self.spark.createDataFrame([(None,)], "loaded STRING")), self.loads, name)
        self._forget_folded()
        return self.warehouse.read_batch(self.rows, name)

    def _forget_folded(self) -> None:
        """Take the partitions before the newest update that covers everything out of the tables."""
        newest = self.spark.table(self.loads).where("loaded IS NULL").agg(F.max("load_batch")).first()[0]
        if newest is None:
            return
        for table in (self.partials, self.rows, self.loads):
            names = [row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {table}").toLocalIterator()]
            if old := ", ".join(f"PARTITION (load_batch = '{name}')" for name in names if name < newest):
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {old}")
