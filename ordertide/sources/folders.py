"""Folders of files: order files dropped for ingest and landed Parquet order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schemas import LANDED_DDL


def read_order_folder(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Every file of an order drop folder, whole: file_path, modified_at, content.

    Each file is one task input; files are never split, so one order stays one row.
    """
    return (spark.read.option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").text(folder, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_modification_time").alias("modified_at"),
                    F.col("value").alias("content")))


def list_files(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Paths of the files directly in ``folder`` (no recursion), without reading their contents."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
            .select(F.col("path").alias("file_path"), F.col("length").alias("bytes"),
                    F.col("modificationTime").alias("modified_at")))


def landed_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's ``path`` and its ``file_path`` as the rows read from it carry it; contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folder)
            .select("path", F.col("_metadata.file_path").alias("file_path")))


def read_landed_folder(spark: SparkSession, folder: str | list[str], merge_schema: bool = False,
                       ignore_corrupt: bool = True, recursive: bool = False) -> DataFrame:
    """Landed order lines with the file that holds each row; unreadable files are skipped.

    With ``merge_schema`` the files may carry different column sets over time; the
    columns are matched by name and a column missing from a file reads as null.
    """
    reader = (spark.read.option("mergeSchema", str(merge_schema).lower())
              .option("ignoreCorruptFiles", str(ignore_corrupt).lower())
              .option("pathGlobFilter", "*.parquet")
              .option("recursiveFileLookup", str(recursive).lower()))
    if not merge_schema:
        reader = reader.schema(LANDED_DDL.replace("file_path STRING, ", ""))
    frame = reader.parquet(*([folder] if isinstance(folder, str) else folder))
    return frame.select(F.col("_metadata.file_path").alias("file_path"), "*")
