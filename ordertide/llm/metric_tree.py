"""Exact nearest vectors by inner product, from an M-tree with best-first search.

One more coordinate gives all vectors the same length, so the largest inner product
is the smallest distance and the triangle inequality holds.  Vectors are dealt out by
their nearest pivot; each share becomes a tree of pages.  A page keeps its pivot, its
covering radius, the distance to its parent's pivot and those of its entries to its
own.  A search visits pages by the best score they can hold, and these distances rule
out pages and entries before their own distances are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.frames import stored

# Vectors in a tree and in a page, and queries searched for at a time.
TREE_ROWS, PAGE_ROWS, BLOCK_QUERIES = 8192, 128, 16384

def _slack(longest: float) -> float:
    """What rounding in the distances of vectors of this squared length can take from a score."""
    return 0.01 + 1e-14 * longest


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def quantized(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """floor(scale * x) of every vector whose components are all finite numbers."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(good)
            .select(F.col(key).cast("long").alias("id"), whole.alias("vector")))


def _lift(rows: np.ndarray, longest: float) -> np.ndarray:
    """Give every vector the length of the longest one."""
    return np.hstack([rows, np.sqrt(np.maximum(longest - (rows ** 2).sum(1), 0))[:, None]])


def _split(rows: np.ndarray, at: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """Pages of at most PAGE_ROWS similar vectors: halve by the nearer of two distant ones."""
    pages, rest = [], [at]
    while rest:
        own = rest.pop()
        if len(own) <= PAGE_ROWS:
            pages.append(own)
            continue
        a = rows[own[np.argmax(((rows[own] - rows[own[seed]]) ** 2).sum(1))]]
        b = rows[own[np.argmax(((rows[own] - a) ** 2).sum(1))]]
        order = np.argsort(rows[own] @ (a - b), kind="stable")
        rest += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
    return pages


def _build(longest: float):
    """One tree from a share of the vectors; a page's entries lie together."""
    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("least")
        ids = table["ids"].combine_chunks()
        lists = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        plain = _matrix(table["vector"].combine_chunks())
        rows = _lift(plain, longest)
        pages = _split(rows, np.arange(len(rows)))
        order = np.concatenate(pages)
        pivots = np.array([rows[p].mean(0) for p in pages])
        distances = [np.sqrt(((rows[p] - pivot) ** 2).sum(1)) for p, pivot in zip(pages, pivots)]
        top = pivots.mean(0)
        parts = [np.cumsum([0, *map(len, pages)]), pivots.ravel(), [d.max() for d in distances],
                 np.sqrt(((pivots - top) ** 2).sum(1)), top, np.concatenate(distances), plain[order].ravel()]
        return pa.table({name: pa.array([x], pa.list_(pa.float64())) for name, x in zip(_TREE, parts)}
                        | {"ids": pa.array([lists.take(pa.array(order)).to_pylist()], pa.list_(pa.list_(pa.int64())))})

    return build


_TREE = ["starts", "pivots", "radii", "parent_distances", "top", "distances", "vectors"]


def _search(tree: dict[str, np.ndarray], query: np.ndarray, longest: float, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
    """Entries with the k best scores in one tree, none below ``floor``; all that tie with the last are kept."""
    size = float(query @ query)
    lifted = np.append(query, 0.0)

    def best(distance: np.ndarray) -> np.ndarray:
        return (size + longest - np.maximum(distance, 0) ** 2) / 2 + _slack(longest)

    starts = tree["starts"]
    to_top = np.sqrt(((lifted - tree["top"]) ** 2).sum())
    near = np.flatnonzero(best(np.abs(to_top - tree["parent_distances"]) - tree["radii"]) >= floor)
    to_pivot = np.sqrt(np.maximum(((tree["pivots"][near] - lifted) ** 2).sum(1), 0))
    bound = best(to_pivot - tree["radii"][near])
    places, scores = np.empty(0, np.int64), np.empty(0)
    for i in np.argsort(-bound).tolist():
        if bound[i] < floor:
            break
        low, high = starts[near[i]], starts[near[i] + 1]
        own = low + np.flatnonzero(best(np.abs(to_pivot[i] - tree["distances"][low:high])) >= floor)
        score = tree["vectors"][own] @ query
        places, scores = np.append(places, own), np.append(scores, score)
        if len(scores) >= k:
            floor = max(floor, np.partition(scores, len(scores) - k)[len(scores) - k])
            places, scores = places[scores >= floor], scores[scores >= floor]
    return places, scores


def nearest(vectors: DataFrame, queries, key: str = "vec_id", vector: str = "embedding", k: int = 5,
            scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``queries`` (a condition) selects.

    Components count as floor(``scale`` * x).  A row is no answer to itself; ties go to the
    smaller key.  Scores are exact up to 2**53.  Returns ``query_id``, ``rank`` from 1, the key and ``score``.  Vectors that
    are null or hold a null or a number that isn't finite take no part; an empty
    table gives no rows.  Keys should be unique; all vectors have one length.
    Queries are taken in blocks, each against every tree.
    """
    spark = vectors.sparkSession
    rows = stored(quantized(vectors, key, vector, scale), "metric_vectors")
    # Of equal vectors only the k + 1 smallest keys can be an answer.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = stored(rows.withColumn("place", place).where(F.col("place") <= k + 1).groupBy("vector")
                     .agg(F.array_sort(F.collect_list("id")).alias("ids"))
                     .withColumn("least", F.col("ids")[0]), "metric_classes")
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x.cast("long") * x)
    count, longest = classes.agg(F.count(F.lit(1)), F.max(square)).first()
    empty = spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")
    if not count:
        return empty
    longest = float(longest)
    # Pivots are as many as trees: one vector for each TREE_ROWS.
    pivots = np.array([r[0] for r in classes.orderBy(F.xxhash64("least")).limit(count // TREE_ROWS + 1)
                       .select("vector").toLocalIterator()], np.float64)
    centre = spark.sparkContext.broadcast(_lift(pivots, longest))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _lift(_matrix(batch.column(0)), longest)
            near = np.argmax(own @ centre.value.T, 1) if len(own) else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near)], [*batch.schema.names, "pivot"])

    assigned = stored(classes.mapInArrow(assign, "vector array<long>, ids array<long>, least long, pivot long"), "metric_shares")
    # A pivot with many vectors has several trees.
    parts = assigned.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / (2 * TREE_ROWS)).alias("parts"))
    trees = stored(assigned.join(F.broadcast(parts), "pivot")
                   .withColumn("part", F.pmod(F.xxhash64("least"), F.col("parts")))
                   .select("pivot", "part", "vector", "ids", "least").groupBy("pivot", "part")
                   .applyInArrow(_build(longest), ", ".join(f"{c} array<double>" for c in _TREE) + ", ids array<array<long>>"),
                   "metric_trees")
    wanted = stored(rows.where(queries(F.col("id"))).groupBy("vector").agg(F.count(F.lit(1)).alias("n"))
                    .select("vector", F.xxhash64("vector").alias("hash")), "metric_queries")
    blocks = wanted.count() // BLOCK_QUERIES + 1

    def searcher(block: int) -> DataFrame:
        own = wanted.where(F.pmod("hash", F.lit(blocks)) == block).select("vector").toArrow()["vector"].combine_chunks()
        shared = spark.sparkContext.broadcast((own, pivots))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, pivots = shared.value
            matrix = _matrix(own) if len(own) else np.empty((0, pivots.shape[1]))
            for batch in batches:
                for row in range(batch.num_rows):
                    tree = {c: batch.column(i)[row].values.to_numpy() for i, c in enumerate(_TREE)}
                    tree["starts"] = tree["starts"].astype(np.int64)
                    tree["pivots"] = tree["pivots"].reshape(len(tree["radii"]), -1)
                    tree["vectors"] = tree["vectors"].reshape(len(tree["distances"]), -1)
                    ids = batch.column(len(_TREE))[row].values
                    asked, found, scores = [], [], []
                    for i, query in enumerate(matrix):
                        # The pivots are answers too: the score of the last of k + 1 is a floor.
                        known = np.partition(pivots @ query, len(pivots) - k - 1)[len(pivots) - k - 1] if len(pivots) > k else -np.inf
                        places, score = _search(tree, query, longest, k + 1, known)
                        asked.append(np.full(len(places), i))
                        found.append(places)
                        scores.append(score)
                    if asked:
                        yield pa.RecordBatch.from_arrays(
                            [own.take(pa.array(np.concatenate(asked))), ids.take(pa.array(np.concatenate(found))),
                             pa.array(np.rint(np.concatenate(scores)).astype(np.int64))], ["vector", "ids", "score"])

        return trees.mapInArrow(find, "vector array<long>, ids array<long>, score long")

    found = searcher(0)
    for block in range(1, blocks):
        found = found.unionByName(searcher(block))
    order = [F.desc("score"), F.asc("answer")]
    best = (found.select("vector", F.explode("ids").alias("answer"), "score")
            .withColumn("place", F.row_number().over(Window.partitionBy("vector").orderBy(*order)))
            .where(F.col("place") <= k + 1).drop("place"))
    asked = rows.where(queries(F.col("id"))).withColumnRenamed("id", "query_id")
    return (asked.join(best, "vector").where("answer <> query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("answer").alias(key), "score"))
