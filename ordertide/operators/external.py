"""Loading landed files into a warehouse outside the catalog, through any Spark format.

The target may be a warehouse connector or, without one, a folder of files.  Nothing in it is
ever replaced: each load adds its rows with the load's name, and the ledger commits it.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.json import json_string_literal
from ordertide.operators.facts import user_summary
from ordertide.operators.warehouse import Warehouse, _stamp
from ordertide.schemas import FACT_COLUMNS, FACT_DDL, SUMMARY_DDL

log = logging.getLogger(__name__)

_FACT, _SUMMARY = f"{FACT_DDL}, load_batch STRING", f"{SUMMARY_DDL}, load_batch STRING"
_MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Options without which a text format would lose parts of a value.
_EXACT = {"json": _MICROSECONDS, "csv": _MICROSECONDS | {"escape": '"'}}


class ExternalTarget:
    """Tables behind a Spark ``source_format`` and its ``options``.

    File formats take a ``path`` option, the folder of all tables; connectors get the table's
    name in the option that ``table_option`` names.
    """

    def __init__(self, spark: SparkSession, source_format: str, options: dict[str, str], table_option: str = "dbtable"):
        self.spark, self.format, self.table_option = spark, source_format, table_option
        self.options = _EXACT.get(source_format, {}) | options

    def _of(self, table: str) -> dict[str, str]:
        path = self.options.get("path")
        return self.options | ({self.table_option: table} if path is None else {"path": f"{path.rstrip('/')}/{table}"})

    def append(self, df: DataFrame, table: str) -> None:
        """Add rows to a table.  CSV has one empty value for null and empty text, so it gets text as JSON strings."""
        if self.format == "csv":
            df = df.select(*[F.when(F.col(f.name).isNotNull(), json_string_literal(F.col(f.name))).alias(f.name)
                             if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])
        df.write.format(self.format).options(**self._of(table)).mode("append").save()

    def read(self, table: str, ddl: str) -> DataFrame:
        reader = self.spark.read.format(self.format).options(**self._of(table))
        df = (reader if "path" not in self.options else reader.schema(ddl)).load()
        if self.format != "csv":
            return df

        def text(value: Column) -> Column:
            return F.from_json(F.concat(F.lit("["), value, F.lit("]")), "array<string>")[0]

        return df.select(*[text(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


class ExternalWarehouse:
    """``orders_fact`` and ``orders_summary`` in an external target, with the load ledger of a catalog warehouse."""

    def __init__(self, target: ExternalTarget, ledger: Warehouse, fact_table: str = "orders_fact", summary_table: str = "orders_summary"):
        self.target, self.ledger, self.fact_table, self.summary_table = target, ledger, fact_table, summary_table
        for table, ddl in ((fact_table, _FACT), (summary_table, _SUMMARY)):  # adding no rows creates a table
            target.append(target.spark.createDataFrame([], ddl), table)

    def load(self, landed: DataFrame) -> None:
        """Add the rows of every pending file once, then the summary of all rows if any file was loaded.

        All files are written at once.  If that fails, each half of them is tried on its own,
        down to single files: one that can't be loaded stays pending and stops no other.
        """
        files = (landed.where(F.col("file_path").endswith(".parquet")).join(self.ledger.ledger(), "file_path", "left_anti")
                 .groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
                 .withColumn("place", F.xxhash64("file_path")).checkpoint(eager=True))
        if self._load_files(landed, files):
            self.target.append(user_summary(self.fact()).withColumn("load_batch", F.lit(_stamp())), self.summary_table)

    def _load_files(self, landed: DataFrame, files: DataFrame, bit: int = 0) -> int:
        """The number of ``files`` loaded."""
        count = files.count()
        if not count:
            return 0
        name = f"{_stamp()}-{uuid.uuid4().hex[:8]}"
        try:
            rows = landed.join(files.select("file_path"), "file_path", "left_semi").select(*FACT_COLUMNS, F.lit(name).alias("load_batch"))
            self.target.append(rows, self.fact_table)
        except Exception as error:  # whatever a connector raises
            log.warning("%s files not loaded: %s", count, str(error).splitlines()[0] if str(error) else type(error).__name__)
            if count == 1 or bit > 62:
                return 0
            half = F.shiftright("place", bit).bitwiseAND(1)
            return sum(self._load_files(landed, files.where(half == side), bit + 1) for side in (0, 1))
        self.ledger.record_files(files, name)
        return count

    def fact(self) -> DataFrame:
        """The rows of all loads that the ledger names, 13 columns; rows of a load that broke off don't count."""
        return (self.target.read(self.fact_table, _FACT)
                .join(self.ledger.load_batches(), "load_batch", "left_semi").select(*FACT_COLUMNS))

    def summary(self) -> DataFrame:
        """The newest summary."""
        rows = self.target.read(self.summary_table, _SUMMARY)
        return rows.join(rows.agg(F.max("load_batch").alias("load_batch")), "load_batch", "left_semi").drop("load_batch")
