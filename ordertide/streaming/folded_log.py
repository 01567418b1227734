"""A table of partial results that a stream appends to, batch by batch, and folds from time to time.

Reading folds the newest snapshot and the batches after it, so neither reads nor
storage per read grow with the age of the stream.  Earlier files stay in place, unread.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources import filesystem


class FoldedLog:
    """Batches under ``folder``; ``fold`` merges partial results and may be applied again to its own output."""

    def __init__(self, folder: str, fold: Callable[[DataFrame], DataFrame], every: int = 50):
        self.folder = folder.rstrip("/")
        self.fold = fold
        self.every = every

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch; a replay replaces it.  Every ``every``-th batch also stores a snapshot."""
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{self.folder}/batches/{batch_id:012d}")
        done = batch_id + 1
        if done % self.every == 0 and not filesystem.read_marker(spark, f"{self.folder}/finished/{done:012d}"):
            snapshot = f"{self.folder}/snapshots/{done:012d}-{uuid.uuid4().hex}"
            self.read(spark).write.parquet(snapshot)
            filesystem.write_marker(spark, f"{self.folder}/finished/{done:012d}", snapshot)

    def read(self, spark: SparkSession) -> DataFrame:
        """All batches so far, folded."""
        done, parts = 0, []
        for name in reversed(filesystem.names(spark, f"{self.folder}/finished")):
            if snapshot := filesystem.read_marker(spark, f"{self.folder}/finished/{name}"):
                done, parts = int(name), [snapshot]
                break
        parts += [f"{self.folder}/batches/{name}" for name in filesystem.names(spark, f"{self.folder}/batches") if int(name) >= done]
        return self.fold(spark.read.parquet(*parts))
