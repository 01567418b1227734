"""Parquet tables in a data folder, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that hold exactly table ``name``: its own folder of part files, or its one file."""
    path = table_path(data_dir, name)
    return (path, "*.parquet") if filesystem.is_folder(spark, path) else (data_dir, f"{name}.parquet")


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream: new part files in its folder arrive as new micro-batches.

    A table of one file is read once.  Other tables in ``data_dir`` are never read.
    """
    folder, pattern = stream_location(spark, data_dir, name)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
