"""Loading landed order lines into the warehouse exactly once, and the ledger of loads.

The landed lines carry the file that holds each row (``file_path``), from the
``_metadata.file_path`` of a folder read or from a table that already has it.  A
file is pending until the ledger names it.  A load appends the pending rows to
``orders_fact`` in a partition named by its load batch, then one row per file to the
ledger.  The ledger's rows commit the load; what it doesn't name is never read.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.operators.facts import lines_once, user_summary
from ordertide.schemas import FACT_COLUMNS, FACT_DDL, LEDGER_DDL
from ordertide.sources import filesystem

log = logging.getLogger(__name__)
# Up to this many names are sent to every task (a few tens of megabytes).
MOST_NAMES = 200_000


def file_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def landed_files(landed: DataFrame) -> DataFrame:
    """Distinct landed files whose name ends in '.parquet', with their row counts."""
    return (landed.where(F.col("file_path").endswith(".parquet"))
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
            .select("file_path", file_name(F.col("file_path")).alias("file_name"), "rows"))


def short_list(names: DataFrame) -> DataFrame:
    """Different names of files or loads, sent to all tasks that join them unless there are very many.

    Spark guesses their size from the table that they were taken from, and would shuffle every row of the other side.
    """
    names = names.distinct()
    return F.broadcast(names) if names.limit(MOST_NAMES + 1).count() <= MOST_NAMES else names


def _ledger_paths(ledger: DataFrame) -> DataFrame:
    return short_list(ledger.select("file_path"))


def pending_files(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Landed files that no ledger row names, whatever its row count."""
    return (landed_files(landed).join(_ledger_paths(ledger), "file_path", "left_anti")
            .select("file_path", "rows"))


def rows_per_file(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows and latest batch time per landed file, and how often the ledger names it."""
    per_file = landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"),
                                               F.max("processed_at").alias("processed_at"))
    loads = ledger.groupBy("file_path").agg(F.count(F.lit(1)).alias("loads"))
    return (per_file.join(loads, "file_path", "left")
            .select("file_path", "rows", "processed_at",
                    F.coalesce(F.col("loads") > 0, F.lit(False)).alias("loaded"),
                    F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads")))


def load_report(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """One line: files found and loaded, rows found, loaded and still pending."""
    files = rows_per_file(landed, ledger)
    return (files.agg(F.count(F.lit(1)).alias("files_found"),
                      F.count_if("loaded").alias("files_loaded"),
                      F.sum("rows").alias("rows_found"),
                      F.sum(F.when(F.col("loaded"), F.col("rows")).otherwise(0)).alias("rows_loaded"))
            .select(F.coalesce("files_found", F.lit(0)).cast("bigint").alias("files_found"),
                    F.coalesce("files_loaded", F.lit(0)).cast("bigint").alias("files_loaded"),
                    F.coalesce("rows_found", F.lit(0)).cast("bigint").alias("rows_found"),
                    F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"))
            .withColumn("rows_pending", F.col("rows_found") - F.col("rows_loaded")))


def ledger_reconcile(landed: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each ledger row against the landed files: present, actual rows, and whether they match."""
    actual = landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("actual"))
    joined = ledger.join(actual, "file_path", "left")
    actual_rows = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return joined.select("load_id", "file_path", F.col("row_count").alias("recorded"),
                         actual_rows.alias("actual"), (actual_rows > 0).alias("present"),
                         (F.col("row_count") == actual_rows).alias("matches"))


def _stamp() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")


class Warehouse:
    """The warehouse tables of one catalog database, with their files under one root folder.

    ``orders_fact`` (the 13 fact columns) and ``load_ledger`` are catalog tables
    partitioned by load batch and written with dynamic partition overwrite, so a
    retried batch replaces its own partition.  ``orders_summary`` points at a
    complete versioned folder and is switched to a new one at once, so readers
    never see a mix of old and new rows.
    """

    def __init__(self, spark: SparkSession, root: str, database: str = "etl_warehouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.fact_dir = f"{self.root}/orders_fact"
        self.ledger_dir = f"{self.root}/load_ledger"
        self.summary_root = f"{self.root}/orders_summary"
        self.fact_table = f"{database}.orders_fact"
        self.ledger_table = f"{database}.load_ledger"
        self.summary_table = f"{database}.orders_summary"
        self.create_tables()

    # -- tables --------------------------------------------------------------
    def create_tables(self) -> None:
        """Create the database, the fact table and the ledger if absent; existing ones are kept."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/catalog'")
        self.batch_table("orders_fact", FACT_DDL)
        self.batch_table("load_ledger", LEDGER_DDL)

    def list_tables(self) -> DataFrame:
        """The database's own tables; temporary views of the session are left out."""
        return self.spark.sql(f"SHOW TABLES IN {self.database}").where("NOT isTemporary")

    def batch_table(self, name: str, ddl: str) -> str:
        """Create a table that is written batch by batch, if absent; returns its full name."""
        folder, table = f"{self.root}/{name}", f"{self.database}.{name}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ddl}, load_batch STRING) "
                       f"USING parquet PARTITIONED BY (load_batch) LOCATION '{folder}'")
        if filesystem.exists(self.spark, folder):  # find the partitions that an earlier process wrote
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
        return table

    def _loaded(self, load_batch: str | None = None) -> DataFrame:
        """Fact rows of committed load batches: those that the ledger names."""
        fact, ledger = self.spark.table(self.fact_table), self._commits()
        if load_batch is not None:
            fact, ledger = (t.where(F.col("load_batch") == load_batch) for t in (fact, ledger))
        return fact.join(ledger.select("load_batch").distinct(), "load_batch", "left_semi").select(*FACT_COLUMNS)

    def _commits(self) -> DataFrame:
        """Ledger rows of the batches that no rebuild has replaced.

        A rebuild names each batch that it replaces in a row without a file.
        """
        ledger = self.spark.table(self.ledger_table)
        replaced = ledger.where("file_path IS NULL").select(F.col("load_id").alias("load_batch"))
        return ledger.where("file_path IS NOT NULL").join(replaced, "load_batch", "left_anti")

    def fact(self, load_batches: DataFrame | None = None) -> DataFrame:
        """The fact rows loaded so far, 13 columns, or only those of some committed ``load_batches``.

        Rows of other batches aren't read: the batch names prune the table's partitions.
        """
        if load_batches is None:
            return self._loaded()
        return self.spark.table(self.fact_table).join(short_list(load_batches), "load_batch", "left_semi").select(*FACT_COLUMNS)

    def load_batches(self) -> DataFrame:
        """Names (``load_batch``) of the committed loads that hold fact rows."""
        return self._commits().select("load_batch").where("load_batch <> 'seed'").distinct()

    def ledger(self) -> DataFrame:
        return self._commits().select("file_path", "load_id", "row_count", "loaded_at")

    def write_batch(self, df: DataFrame, table: str, load_batch: str) -> None:
        """Replace one load batch's partition of ``table`` with the rows of ``df``."""
        # The frame's own session runs the insert: inside a streaming batch it is a
        # clone whose temporary views the warehouse's session cannot see.
        session = df.sparkSession
        view = f"_load_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        try:
            session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_batch = '{load_batch}') "
                        f"SELECT * FROM {view}")
        finally:
            session.catalog.dropTempView(view)

    def read_batch(self, table: str, load_batch: str) -> DataFrame:
        """The rows of one batch of ``table``, which stay readable after the table has dropped it."""
        name = table.split(".", 1)[1]
        columns = self.spark.table(table).drop("load_batch").schema
        return self.spark.read.schema(columns).parquet(f"{self.root}/{name}/load_batch={load_batch}")

    def seed_ledger(self, ledger: DataFrame) -> None:
        """Start from an existing ledger, such as the one of an earlier loader."""
        self.write_batch(ledger.select("file_path", "load_id", "row_count", "loaded_at"),
                              self.ledger_table, "seed")

    # -- loading -------------------------------------------------------------
    def load(self, landed: DataFrame, load_batch: str | None = None, staged: DataFrame | None = None) -> DataFrame:
        """Append the rows of every pending file once and record one ledger row per file.

        The ledger rows, written last, commit the load: fact rows of a batch that the
        ledger doesn't name are never read, so a load that broke off between the two
        writes counts as not done and its files stay pending.  ``load_batch`` names the
        batch; one that is committed already is left as it is.  With ``staged``, only
        files that it lists (``file_path``) are loaded.  Returns the batch's rows, 13
        columns.
        """
        load_batch = load_batch or f"load-{uuid.uuid4().hex}"
        if not self.spark.table(self.ledger_table).where(F.col("load_batch") == load_batch).isEmpty():
            return self._loaded(load_batch)
        if staged is not None:
            landed = landed.join(short_list(staged.select("file_path")), "file_path", "left_semi")
        pending_rows = (landed.where(F.col("file_path").endswith(".parquet"))
                        .join(_ledger_paths(self.ledger()), "file_path", "left_anti"))
        # The per-file counts are small (one row per file); checkpointing them cuts the
        # plan off from the ledger table that is written below.
        files = (pending_rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count"))
                 .checkpoint(eager=True))
        if files.isEmpty():
            return self.fact().limit(0)
        self.write_batch(pending_rows.join(short_list(files.select("file_path")), "file_path", "left_semi")
                              .select(*FACT_COLUMNS), self.fact_table, load_batch)
        self.record_files(files, load_batch)
        return self._loaded(load_batch)

    def record_files(self, files: DataFrame, load_batch: str, replaced: DataFrame | None = None) -> None:
        """Write a batch's ledger rows: one per file (``file_path``, ``row_count``), one per replaced batch."""
        rows = files.select("file_path", F.concat(F.lit(f"load-{load_batch}-"), F.sha2("file_path", 256)).alias("load_id"),
                            F.col("row_count").cast("bigint").alias("row_count"), F.current_timestamp().alias("loaded_at"))
        if replaced is not None:
            rows = rows.unionByName(replaced.select(F.col("load_batch").alias("load_id"), F.current_timestamp().alias("loaded_at")),
                                    allowMissingColumns=True).select(*rows.columns)
        self.write_batch(rows, self.ledger_table, load_batch)

    def rebuild(self, landed: DataFrame) -> DataFrame:
        """Replace all loaded rows by the landed files' lines, each once, then rebuild the summary.

        Repairs a warehouse inflated by repeated batches and loads.  The new ledger rows
        name every landed file and the batches that they replace, in one write: readers
        see the old rows or the new ones.  Returns the new fact rows.
        """
        load_batch = f"rebuild-{uuid.uuid4().hex}"
        landed = landed.where(F.col("file_path").endswith(".parquet"))
        earlier = self.spark.table(self.ledger_table).select("load_batch").distinct().checkpoint(eager=True)
        self.write_batch(lines_once(landed), self.fact_table, load_batch)
        self.record_files(landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("row_count")), load_batch, earlier)
        self.refresh_summary()
        return self.fact()

    def load_folder(self, folder: str, load_batch: str | None = None) -> DataFrame:
        """Load the pending files of a landed folder; unreadable files are skipped and stay pending.

        Only files that the ledger doesn't name are read.  One of which fewer rows can be
        read than its footer tells gets no row and no ledger row, and is tried again by
        the next load.
        """
        from ordertide.sources.folders import landed_paths, read_landed_folder
        pending = landed_paths(self.spark, folder).join(_ledger_paths(self.ledger()), "file_path", "left_anti")
        paths = [row["path"] for row in pending.select("path").toLocalIterator()]
        if not paths:
            return self.fact().limit(0)
        landed = read_landed_folder(self.spark, paths)
        told = landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("told"))
        # The digest makes Spark read every column; a plain count takes the footer's word.
        found = landed.groupBy("file_path").agg(F.count(F.lit(1)).alias("found"), F.bit_xor(F.xxhash64(*FACT_COLUMNS)).alias("digest"))
        whole = told.join(found, "file_path").where("told = found AND digest IS NOT NULL").select("file_path").checkpoint(eager=True)
        return self.load(landed, load_batch, staged=whole)

    # -- summary ---------------------------------------------------------------
    def publish_table(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` by the rows of ``df`` at once.

        The rows are written to a new versioned folder; only then is the catalog
        table pointed at it, so readers see the old rows or the new ones, never a mix.
        """
        version = f"{self.root}/{name}/v={_stamp()}-{uuid.uuid4().hex[:6]}"
        df.write.mode("error").parquet(version)
        table = f"{self.database}.{name}"
        if self._kind(table) == "VIEW":
            self.spark.sql(f"DROP VIEW {table}")
        if self.spark.catalog.tableExists(table):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
            self.spark.catalog.refreshTable(table)
        else:
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{version}'")
        return self.spark.table(table)

    def _kind(self, table: str) -> str | None:
        return self.spark.catalog.getTable(table).tableType if self.spark.catalog.tableExists(table) else None

    def publish_view(self, name: str, sql: str) -> None:
        """Make ``name`` a view; a table of that name leaves the catalog, and its files stay."""
        table = f"{self.database}.{name}"
        if self._kind(table) not in (None, "VIEW"):
            self.spark.sql(f"DROP TABLE {table}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {table} AS {sql}")

    def refresh_summary(self, fact: DataFrame | None = None, now: Column | None = None) -> DataFrame:
        """Rebuild orders_summary in full, switch readers to it at once and log the top ten users."""
        self.publish_table("orders_summary", user_summary(self.fact() if fact is None else fact, now))
        for row in self.summary().limit(10).toLocalIterator():
            log.info("top user %s: %s orders, %s spent", row["user_id"], row["total_orders"], row["total_amount"])
        return self.summary()

    def summary(self) -> DataFrame:
        from ordertide.operators.facts import spend_order
        return self.spark.table(self.summary_table).orderBy(*spend_order())


def new_warehouse(spark: SparkSession, root: str, prefix: str = "etl_warehouse") -> Warehouse:
    """A warehouse in its own catalog database, named after a digest of its root folder."""
    digest = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return Warehouse(spark, root, database=f"{prefix}_{digest}")


def staged_names(files: DataFrame) -> DataFrame:
    """Where each file (``file_path``) is staged: under its name, or its whole path if files of several folders share the name."""
    named = files.select("file_path", file_name(F.col("file_path")).alias("name"))
    shared = named.groupBy("name").agg((F.count(F.lit(1)) > 1).alias("shared"))
    path = F.regexp_replace("file_path", "^/", "")
    return named.join(shared, "name").select("file_path", F.concat(F.lit("orders/"), F.when(F.col("shared"), path).otherwise(F.col("name"))).alias("staged_name"))


def stage_pending(landed: DataFrame, ledger: DataFrame, staging_root: str) -> DataFrame:
    """Copy each pending file's rows to the staging root under the ``orders/`` prefix.

    Rows go to ``orders/staged_name=<name>/source=<digest of the path>/`` with the 13 fact
    columns, so no copy replaces that of another file; a retry overwrites the same file's
    folder.  The staged rows are counted back, and only files whose copy holds all their
    rows are reported as staged (ready to load).
    """
    files = pending_files(landed, ledger)
    names = staged_names(files).checkpoint(eager=True)
    target = f"{staging_root.rstrip('/')}/orders"
    source = F.sha2("file_path", 256).alias("source")
    (landed.join(names, "file_path").select(*FACT_COLUMNS, F.substring("staged_name", len("orders/") + 1, 2**31 - 1).alias("staged_name"), source)
     .hint("rebalance", "source")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("staged_name", "source").parquet(target))
    staged_counts = (landed.sparkSession.read.schema(f"{FACT_DDL}, staged_name STRING, source STRING").parquet(target)
                     .groupBy("source").agg(F.count(F.lit(1)).alias("copied")))
    return (files.join(names, "file_path").withColumn("source", source).join(staged_counts, "source")
            .where(F.col("copied") == F.col("rows")).select("file_path", "staged_name", "rows"))


def load_latency(landed: DataFrame, ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of landing: files loaded, and the delay in seconds to their first load.

    A file's delay runs from its latest processed_at to its earliest ledger
    loaded_at; files never loaded are not counted.  Count and maximum are exact,
    the 50th and 90th percentiles approximate.
    """
    from ordertide.functions.timestamps import seconds_between

    landed_at = landed.groupBy("file_path").agg(F.max("processed_at").alias("landed_at"))
    first_load = ledger.groupBy("file_path").agg(F.min("loaded_at").alias("loaded_at"))
    delays = (landed_at.join(first_load, "file_path")
              .select(F.to_date(F.to_utc_timestamp("landed_at", F.current_timezone())).alias("day"),
                      seconds_between(F.col("loaded_at"), F.col("landed_at")).alias("delay")))
    return (delays.groupBy("day")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.percentile_approx("delay", [0.5, 0.9], accuracy).alias("q"),
                 F.max("delay").alias("max_delay"))
            .select("day", "files", F.col("q")[0].alias("p50_delay"), F.col("q")[1].alias("p90_delay"),
                    "max_delay")
            .orderBy("day"))
