"""Small helpers of the operators: shared tables between steps, checked broadcasts, components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.session import new_run_dir

# A broadcast side holds at most this many rows of a few numbers each (about 32 MB).
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Steps that read it more than once don't compute it again, and a lost executor
    costs only its own part.  Writing and reading hold up to ``rows_at_once`` rows of a
    task in memory, by default thousands: name a small number for rows of several megabytes.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    writer = df.write.option("compression", "zstd")
    if rows_at_once:
        # The writer would keep each row group's least and greatest values, whole rows here, until the file ends.
        writer = (writer.option("parquet.block.row.count.limit", rows_at_once)
                  .option("parquet.column.statistics.enabled", "false"))
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """Mark a join side for broadcast if its counted ``rows`` are few; else Spark shuffles it."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Each node (``node``) of the undirected ``edges`` (a, b: long) with its component's least node (``root``).

    Alternates two steps that keep components whole: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows, until each node
    points at its root.  The edges never outgrow their first number, minima are
    combined before the shuffle, and each round is stored, which cuts the lineage.
    """
    def pointed(pairs: DataFrame) -> DataFrame:
        return (pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    edges = stored(pointed(edges), name)
    before = state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = pointed(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = stored(pointed(small), name)
        now = state(edges)
        if now == before:
            break
        before = now
    nodes = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
