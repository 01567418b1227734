"""The document store's change feed as a stream from any source format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.schemas import CHANGE_RECORD_DDL


def read_change_feed(spark: SparkSession, source_format: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Stream raw change records from ``source_format``: files, or a database connector's own format.

    ``options`` go to the source as they are (a ``path``, a connection, a table).  The
    source must give the columns of a change record.
    """
    return spark.readStream.format(source_format).schema(CHANGE_RECORD_DDL).options(**(options or {})).load()
