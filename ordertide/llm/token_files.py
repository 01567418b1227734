"""Token counts of the documents in flat token files that have no index.

A file is a row of fixed-width ids in which a separator ends every document.  Files are
scanned in blocks, each with one vectorised search.  A document may span any number of
blocks: a running sum over the blocks' loose ends puts its parts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def read_token_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """The flat files of a folder, as ``path`` and ``content``; one file has 2 GB at most."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")


def count_tokens(files: DataFrame, separator: int, width: int = 2, block: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``path``, ``document_no`` (from 0) and ``n_tokens``.

    Ids are unsigned little-endian numbers of ``width`` bytes (2 or 4); separators
    aren't counted.  A document without tokens counts 0.  What follows the last
    separator is a document if it has tokens.  An empty or null file has no documents;
    bytes that don't fill an id at the end are an error.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                if not content.is_valid:
                    continue
                tokens = np.frombuffer(content.as_buffer(), f"<u{width}")
                for number, low in enumerate(range(0, len(tokens), block)):
                    part = tokens[low:low + block]
                    ends = np.flatnonzero(part == separator)
                    sizes = np.diff(np.append(-1, ends)) - 1
                    tail = len(part) - (int(ends[-1]) + 1 if len(ends) else 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path.as_py()]), pa.array([number]), pa.array([sizes], pa.list_(pa.int64())),
                         pa.array([tail])], ["path", "block", "sizes", "tail"])

    blocks = files.select("path", "content").mapInArrow(
        scan, "path string, block long, sizes array<long>, tail long")
    # Tokens before a block that belong to its first document: all tails since the last block with a separator.
    so_far = Window.partitionBy("path").orderBy("block")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    run = Window.partitionBy("path", "run").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = (blocks.withColumn("ended", F.size("sizes") > 0)
                .withColumn("run", F.coalesce(F.sum(F.col("ended").cast("long")).over(before), F.lit(0)))
                .withColumn("before", F.coalesce(F.sum(F.size("sizes")).over(before), F.lit(0)))
                # The tail of the block that ended the last run opens this one.
                .withColumn("opening", F.coalesce(F.max(F.when(F.col("ended"), F.struct("block", "tail"))).over(before)["tail"], F.lit(0)))
                .withColumn("carry", F.col("opening") + F.coalesce(
                    F.sum(F.when(~F.col("ended"), F.col("tail")).otherwise(0)).over(run), F.lit(0)))
                .withColumn("last", F.lead("block").over(so_far).isNull()))
    sizes = F.transform("sizes", lambda n, i: n + F.when(i == 0, F.col("carry")).otherwise(0))
    rest = F.col("tail") + F.when(F.col("ended"), 0).otherwise(F.col("carry"))
    whole = stitched.select("path", "before", F.concat(
        sizes, F.when(F.col("last") & (rest > 0), F.array(rest)).otherwise(F.array().cast("array<long>"))).alias("sizes"))
    return whole.select("path", "before", F.posexplode("sizes").alias("place", "n_tokens")).select(
        "path", (F.col("before") + F.col("place")).alias("document_no"), "n_tokens")
