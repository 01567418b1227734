"""Small file operations on any Hadoop filesystem (local, HDFS, object stores) through Spark's JVM."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible files and folders directly in ``folder``, sorted; none if it doesn't exist."""
    fs, p = _fs(spark, folder)
    found = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(n for n in found if n[0] not in "._")


def parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the '.parquet' files directly in ``folder``, sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    names = [s.getPath().toString() for s in fs.listStatus(p) if s.isFile()]
    return sorted(n for n in names if n.endswith(".parquet"))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, which is atomic; an error if it fails or ``target`` exists."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker, or None if there is none or it was left unfinished."""
    return next((row["value"] for row in spark.read.text(path).take(1)), None) if exists(spark, path) else None


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, replacing one left by an unfinished attempt."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
