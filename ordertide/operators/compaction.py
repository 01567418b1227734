"""Merging the many small files that short micro-batches land into few large ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.warehouse import Warehouse
from ordertide.schemas import FACT_COLUMNS, FACT_DDL


def compact(landed: DataFrame, warehouse: Warehouse, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite landed files into a new folder of larger ones; the ledger keeps what is loaded.

    Loaded and pending rows never share a file, and each old file goes whole into one
    new file, so there are never more files than before.  The new files count only once all
    are written: the ledger rows of the loaded ones come last.  Old files stay in place
    for readers that still use them.  Returns the fact columns with the new
    ``file_path`` and ``loaded``.
    """
    spark = landed.sparkSession
    landed = landed.where(F.col("file_path").endswith(".parquet"))
    named = warehouse.ledger().select("file_path", F.lit(True).alias("loaded")).distinct()
    files = (landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows")).join(named, "file_path", "left")
             .withColumn("loaded", F.coalesce("loaded", F.lit(False))).checkpoint(eager=True))
    # At most one row for the loaded files and one for the pending ones.
    merged = {r["loaded"]: max(1, min(r["files"], -(-r["rows"] // rows_per_file))) for r in
              files.groupBy("loaded").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).collect()}
    count = F.when(F.col("loaded"), merged.get(True, 1)).otherwise(merged.get(False, 1))
    placed = files.select("file_path", "loaded", F.pmod(F.xxhash64("file_path"), count).alias("part"))

    load_batch = f"compaction-{uuid.uuid4().hex}"
    folder = f"{warehouse.root}/landed/{load_batch}"
    (landed.join(placed, "file_path").select(*FACT_COLUMNS, "loaded", "part")
     .repartition(max(1, sum(merged.values())), "loaded", "part")
     .write.option("maxRecordsPerFile", 0).partitionBy("loaded", "part").parquet(folder))
    rows = (spark.read.schema(f"{FACT_DDL}, loaded BOOLEAN, part BIGINT").parquet(folder)
            .select(F.col("_metadata.file_path").alias("file_path"), *FACT_COLUMNS, "loaded"))
    warehouse.record_files(rows.where("loaded").groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count")), load_batch)
    state = warehouse.ledger().select("file_path", F.lit(True).alias("named")).distinct()
    return (rows.drop("loaded").join(state, "file_path", "left")
            .select("file_path", *FACT_COLUMNS, F.coalesce("named", F.lit(False)).alias("loaded")))
