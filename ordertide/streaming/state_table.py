"""A current-state table of order documents, upserted from batches of change records.

The table is partitioned into hash buckets of the document key.  A batch of
changes is folded together with the stored state of only the buckets it touches:
each stored document enters the fold as a replace record at the feed position of
the last change applied to it, and the touched buckets are then rewritten with
dynamic partition overwrite.  Untouched buckets are never read or written.  When the
table has outgrown its buckets, a batch writes all of it into more buckets in a new
folder, which readers use once it is finished.

Re-applying changes that are already in the state changes nothing, because the
stored document is the latest reset of its key and older changes are ignored by
the fold; so a replayed micro-batch is harmless.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordertide.functions.json import json_string_literal
from ordertide.operators.capture import (DEFAULT_COLLECTION, DEFAULT_DATABASE, change_feed_source,
                                         document_key_text)
from ordertide.operators.current_state import order_current_state
from ordertide.sources import filesystem

STATE_DDL = "document_key STRING, document STRING, last_token STRING, last_time TIMESTAMP, bucket INT"


class OrderStateTable:
    """Live order documents under ``folder``, one row per document present.

    The number of buckets follows from the number of documents.
    """

    def __init__(self, spark: SparkSession, folder: str, documents_per_bucket: int = 50_000,
                 database: str = DEFAULT_DATABASE, collection: str = DEFAULT_COLLECTION):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.documents_per_bucket = documents_per_bucket
        self.database = database
        self.collection = collection

    def _current(self) -> tuple[int, str | None]:
        """The number of buckets and the folder that holds them; 0 and None before the first load."""
        for name in reversed(filesystem.names(self.spark, f"{self.folder}/finished")):
            if data := filesystem.read_marker(self.spark, f"{self.folder}/finished/{name}"):
                return int(name), data
        return 0, None

    def stored(self) -> DataFrame:
        _, data = self._current()
        if data is None:
            return self.spark.createDataFrame([], STATE_DDL)
        return self.spark.read.schema(STATE_DDL).parquet(data).where(F.col("document_key").isNotNull())

    def view(self) -> DataFrame:
        """document_key, document (normalised JSON) and last_token of every live document."""
        return self.stored().select("document_key", "document", "last_token")

    def upsert(self, records: DataFrame) -> None:
        """Apply a batch of raw change records to the state of the buckets they touch."""
        buckets, data = self._current()
        key = document_key_text(F.col("documentKey._id"))
        changes = change_feed_source(records, self.database, self.collection)
        documents = self.stored().count() + changes.agg(F.approx_count_distinct(key)).first()[0]
        needed = max(1, math.ceil(documents / self.documents_per_bucket))
        grows = data is None or needed > 2 * buckets
        if grows:
            buckets, data = needed, f"{self.folder}/documents-{uuid.uuid4().hex}"

        def bucket(key):
            return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

        changes = changes.withColumn("bucket", bucket(key))
        touched = changes.select("bucket").distinct()
        # The stored documents of the touched buckets, as replace records at their
        # last applied position (dynamic pruning reads only those buckets).
        previous = self.stored() if grows else self.stored().join(touched, "bucket", "left_semi")
        previous = (previous
                    .select(F.col("last_token").alias("resume_token"), F.col("last_time").alias("cluster_time"),
                            F.lit("replace").alias("operationType"),
                            F.struct(F.lit(self.database).alias("db"), F.lit(self.collection).alias("coll")).alias("ns"),
                            F.struct(json_string_literal(F.col("document_key")).alias("_id")).alias("documentKey"),
                            F.col("document").alias("fullDocument"),
                            F.lit(None).cast("struct<updatedFields:string,removedFields:array<string>>")
                            .alias("updateDescription")))
        merged = changes.drop("bucket").unionByName(previous)
        folded = order_current_state(merged, self.database, self.collection)
        times = (merged.select(F.col("resume_token").alias("last_token"), F.col("cluster_time").alias("last_time"))
                 .dropDuplicates(["last_token"]))
        # Written once to the shared checkpoint folder: the fold runs once, and the plan
        # no longer reads the stored folder that is rewritten below.
        live = (folded.join(times, "last_token", "left")
                .withColumn("bucket", bucket(F.col("document_key")))
                .select("document_key", "document", "last_token", "last_time", "bucket")
                .checkpoint(eager=True))
        # A touched bucket left with no live document gets one placeholder row (null
        # key), so that overwriting it removes its old rows; readers skip placeholders.
        emptied = touched.join(live.select("bucket").distinct(), "bucket", "left_anti").select(
            F.lit(None).cast("string").alias("document_key"), F.lit(None).cast("string").alias("document"),
            F.lit(None).cast("string").alias("last_token"), F.lit(None).cast("timestamp").alias("last_time"),
            "bucket")
        # One task per bucket writes that bucket's file, instead of every task writing a
        # small file into every bucket.
        (live.unionByName(emptied).repartition(buckets, "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(data))
        if grows:
            filesystem.write_marker(self.spark, f"{self.folder}/finished/{buckets:012d}", data)

    def start(self, records: DataFrame, checkpoint: str, interval: str | None = "10 seconds") -> StreamingQuery:
        """Keep the table up to date from a stream of change records."""
        writer = (records.writeStream.foreachBatch(lambda batch, batch_id: self.upsert(batch))
                  .option("checkpointLocation", checkpoint))
        writer = writer.trigger(availableNow=True) if interval is None else writer.trigger(processingTime=interval)
        return writer.start()
