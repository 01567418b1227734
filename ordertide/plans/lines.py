"""Jobs over the fact table of landed order lines (``order_lines``) and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions.timestamps import utc_month
from ordertide.operators import activity, clustering, compaction, external, facts, warehouse
from ordertide.operators.summary_upkeep import SummaryUpkeep
from ordertide.schemas import SUMMARY_DDL
from ordertide.session import new_run_dir
from ordertide.sources.tables import read_table


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_lines")


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_table(_landed(spark, data_dir))


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_ledger")


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.user_summary(_fact(spark, data_dir))


def orders_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.orders_by_user(_fact(spark, data_dir))


def fact_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fact_row_count(_fact(spark, data_dir))


def spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.spend_ranking(_fact(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.top_users(facts.user_summary(_fact(spark, data_dir)))


def sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.sample_orders(_fact(spark, data_dir))


def summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.summary_preview(facts.user_summary(_fact(spark, data_dir)))


def replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.replayed_lines(_landed(spark, data_dir))


def amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.amount_mismatch(_landed(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.product_name_variants(_fact(spark, data_dir))


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.batch_stats(_landed(spark, data_dir))


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.batch_preview(_landed(spark, data_dir))


# Canned question used when no SQL is given: spend per order status, next to the
# share of users whose summary puts them in the top ten.
DEFAULT_CUSTOM_SQL = """
SELECT f.status,
       count(*) AS lines,
       count(DISTINCT f.order_id) AS orders,
       round(sum(f.line_total), 2) AS spend,
       count(DISTINCT CASE WHEN s.user_id IS NOT NULL THEN f.user_id END) AS top_users
FROM orders_fact f
LEFT JOIN (SELECT user_id FROM orders_summary ORDER BY total_amount DESC NULLS LAST, user_id LIMIT 10) s
  ON f.user_id = s.user_id
GROUP BY f.status
ORDER BY spend DESC NULLS LAST, f.status
"""


def custom_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_CUSTOM_SQL,
               args: dict | None = None) -> DataFrame:
    """Run a user's own Spark SQL over ``orders_fact`` and ``orders_summary``."""
    fact = _fact(spark, data_dir)
    fact.createOrReplaceTempView("orders_fact")
    facts.user_summary(fact).createOrReplaceTempView("orders_summary")
    return spark.sql(sql, args=args)


def new_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.landed_files(_landed(spark, data_dir))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.pending_files(_landed(spark, data_dir), _ledger(spark, data_dir))


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.rows_per_file(_landed(spark, data_dir), _ledger(spark, data_dir))


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.load_report(_landed(spark, data_dir), _ledger(spark, data_dir))


def ledger_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.ledger_reconcile(_landed(spark, data_dir), _ledger(spark, data_dir))


def _warehouse(spark: SparkSession, data_dir: str, job: str) -> warehouse.Warehouse:
    """A warehouse in a new folder, starting from the ledger of the data folder."""
    wh = warehouse.new_warehouse(spark, new_run_dir(spark, job))
    wh.seed_ledger(_ledger(spark, data_dir))
    return wh


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every pending landed file to orders_fact once; returns the rows appended."""
    return _warehouse(spark, data_dir, "warehouse_load").load(_landed(spark, data_dir))


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every pending file, then rebuild the summary if anything loaded."""
    wh = _warehouse(spark, data_dir, "warehouse_backfill")
    return backfill(wh, _landed(spark, data_dir))


def backfill(wh: warehouse.Warehouse, landed: DataFrame) -> DataFrame:
    """One-shot load of all pending files whose staged copy is whole; the summary is rebuilt if any loaded."""
    before = wh.ledger().select("load_id").checkpoint(eager=True)
    staged = warehouse.stage_pending(landed, wh.ledger(), f"{wh.root}/staging").checkpoint(eager=True)
    wh.load(landed, staged=staged)
    loaded = (wh.ledger().join(before, "load_id", "left_anti")
              .select("file_path", F.col("row_count").alias("rows"))
              .checkpoint(eager=True))
    if not loaded.isEmpty():
        wh.refresh_summary()
    return loaded


def summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace orders_summary from the fact table and return it (top ten via top_users)."""
    wh = warehouse.new_warehouse(spark, new_run_dir(spark, "summary_refresh"))
    return wh.refresh_summary(_fact(spark, data_dir))


def incremental_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files month by month, keeping orders_summary up to date; returns what each load changed.

    The warehouse starts with the files that the ledger names.  A file belongs to the UTC
    month of its latest batch.  One row per load and user with rows in it.
    """
    landed, ledger = _landed(spark, data_dir), _ledger(spark, data_dir)
    wh = warehouse.new_warehouse(spark, new_run_dir(spark, "incremental_summary"))
    upkeep = SummaryUpkeep(wh)
    wh.load(landed, staged=ledger)
    upkeep.update()
    return load_by_month(wh, upkeep, landed)


def load_by_month(wh: warehouse.Warehouse, upkeep: SummaryUpkeep, landed: DataFrame) -> DataFrame:
    """Load the pending files in one load per month, ascending; returns the summary rows that each load changed."""
    months = (landed.where(F.col("file_path").endswith(".parquet")).groupBy("file_path")
              .agg(utc_month(F.max("processed_at")).alias("load_month"))
              .join(wh.ledger(), "file_path", "left_anti").checkpoint(eager=True))
    changes = wh.spark.createDataFrame([], f"load_month TIMESTAMP, {SUMMARY_DDL}")
    # One row per calendar month with pending files.
    for month in months.select(F.unix_seconds("load_month").alias("s")).distinct().orderBy("s").toLocalIterator():
        load_month = F.timestamp_seconds(F.lit(month["s"]))
        wh.load(landed, staged=months.where(F.col("load_month") == load_month))
        changes = changes.unionByName(upkeep.update().select(load_month.alias("load_month"), "*"))
    return changes.drop("computed_at")


def staged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each pending landed file under the staging root's orders/ prefix."""
    root = new_run_dir(spark, "staged_export")
    return warehouse.stage_pending(_landed(spark, data_dir), _ledger(spark, data_dir), f"{root}/staging")


# Reference SQL (DuckDB dialect) for the questions above, over a view per table.
ORDERS_BY_USER_SQL = """
SELECT user_id, count(DISTINCT order_id) AS num_orders, sum(line_total) AS total_spent
FROM order_lines GROUP BY user_id
ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST
"""

FACT_ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM order_lines"

SPEND_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS LAST, user_id ASC NULLS LAST) AS position,
       user_id, num_orders, total_spent
FROM (SELECT user_id, count(DISTINCT order_id) AS num_orders, sum(line_total) AS total_spent
      FROM order_lines GROUP BY user_id)
ORDER BY position
"""

TOP_USERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, total_orders, total_amount
FROM (SELECT user_id, count(DISTINCT order_id) AS total_orders, sum(line_total) AS total_amount
      FROM order_lines GROUP BY user_id)
ORDER BY rank LIMIT 10
"""

SAMPLE_ORDERS_SQL = """
SELECT order_id, user_id, product_name, quantity, price, line_total FROM order_lines
ORDER BY order_id NULLS FIRST, user_id NULLS FIRST, product_name NULLS FIRST, quantity NULLS FIRST,
         price NULLS FIRST, line_total NULLS FIRST
LIMIT 10
"""

REPLAYED_LINES_SQL = """
SELECT mongodb_id, order_id, user_id, amount, status, product_id, product_name, quantity, price, line_total,
       created_at, updated_at, processed_at, count(*) AS copies, count(DISTINCT file_path) AS file_count
FROM order_lines
GROUP BY ALL
HAVING count(DISTINCT file_path) > 1
"""

AMOUNT_MISMATCH_SQL = """
WITH first_file AS (
  SELECT mongodb_id, min(file_path) AS file_path FROM order_lines WHERE mongodb_id IS NOT NULL GROUP BY mongodb_id
), per_order AS (
  SELECT l.mongodb_id, max(l.order_id) AS order_id, max(l.amount) AS amount, sum(l.line_total) AS line_sum
  FROM order_lines l JOIN first_file f ON l.mongodb_id = f.mongodb_id AND l.file_path = f.file_path
  GROUP BY l.mongodb_id
)
SELECT mongodb_id, order_id, amount, line_sum, amount - line_sum AS difference FROM per_order
WHERE amount IS NULL OR line_sum IS NULL OR abs(amount - line_sum) > 0.005
"""

PRODUCT_NAME_VARIANTS_SQL = """
SELECT product_id, list_sort(list(DISTINCT product_name) FILTER (WHERE product_name IS NOT NULL)) AS names,
       CAST(count(DISTINCT product_name) AS INTEGER) AS name_count, count(*) AS lines
FROM order_lines WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT product_name) >= 2
"""

BATCH_STATS_SQL = """
SELECT processed_at, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count, sum(line_total) AS total_amount, avg(line_total) AS avg_amount
FROM order_lines GROUP BY processed_at
"""

NEW_FILE_SCAN_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name, count(*) AS rows
FROM order_lines WHERE suffix(file_path, '.parquet') GROUP BY file_path
"""

PENDING_FILES_SQL = """
SELECT file_path, count(*) AS rows FROM order_lines
WHERE suffix(file_path, '.parquet') AND file_path NOT IN (SELECT file_path FROM load_ledger)
GROUP BY file_path
"""

ROWS_PER_FILE_SQL = """
SELECT f.file_path, f.rows, f.processed_at, coalesce(l.loads, 0) > 0 AS loaded, coalesce(l.loads, 0) AS loads
FROM (SELECT file_path, count(*) AS rows, max(processed_at) AS processed_at FROM order_lines GROUP BY file_path) f
LEFT JOIN (SELECT file_path, count(*) AS loads FROM load_ledger GROUP BY file_path) l USING (file_path)
"""

LOAD_REPORT_SQL = """
WITH f AS (
  SELECT file_path, count(*) AS rows,
         file_path IN (SELECT file_path FROM load_ledger) AS loaded
  FROM order_lines GROUP BY file_path
)
SELECT count(*) AS files_found, count(*) FILTER (WHERE loaded) AS files_loaded,
       CAST(sum(rows) AS BIGINT) AS rows_found,
       CAST(coalesce(sum(rows) FILTER (WHERE loaded), 0) AS BIGINT) AS rows_loaded,
       CAST(sum(rows) - coalesce(sum(rows) FILTER (WHERE loaded), 0) AS BIGINT) AS rows_pending
FROM f
"""

LEDGER_RECONCILE_SQL = """
SELECT l.load_id, l.file_path, l.row_count AS recorded, coalesce(a.actual, 0) AS actual,
       coalesce(a.actual, 0) > 0 AS present, l.row_count = coalesce(a.actual, 0) AS matches
FROM load_ledger l
LEFT JOIN (SELECT file_path, count(*) AS actual FROM order_lines GROUP BY file_path) a USING (file_path)
"""

BATCH_PREVIEW_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY processed_at
                               ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, quantity NULLS FIRST,
                                        price NULLS FIRST, mongodb_id NULLS FIRST, product_name NULLS FIRST,
                                        file_path NULLS FIRST) AS position,
         count(*) OVER (PARTITION BY processed_at) AS batch_rows
  FROM order_lines
)
SELECT processed_at, CAST(position AS INTEGER) AS position, order_id, product_name, quantity,
       CAST(CAST(round(CAST(CAST(price AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR)
         AS price_text,
       CAST(CAST(round(CAST(CAST(line_total AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS VARCHAR)
         AS line_total_text,
       greatest(batch_rows - 5, 0) AS remaining
FROM ranked WHERE position <= 5
"""

# Rows appended by a load that starts from the given ledger: every row of a pending file.
WAREHOUSE_LOAD_SQL = """
SELECT mongodb_id, order_id, user_id, amount, status, product_id, product_name, quantity, price, line_total,
       created_at, updated_at, processed_at
FROM order_lines
WHERE suffix(file_path, '.parquet') AND file_path NOT IN (SELECT file_path FROM load_ledger)
"""

WAREHOUSE_BACKFILL_SQL = PENDING_FILES_SQL

STAGED_EXPORT_SQL = """
WITH pending AS (
  SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name, count(*) AS rows
  FROM order_lines
  WHERE suffix(file_path, '.parquet') AND file_path NOT IN (SELECT file_path FROM load_ledger)
  GROUP BY file_path
)
SELECT file_path, 'orders/' || CASE WHEN count(*) OVER (PARTITION BY name) > 1 THEN regexp_replace(file_path, '^/', '')
                                    ELSE name END AS staged_name, rows
FROM pending
"""


def list_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables if absent, load and summarise, then list the database's tables."""
    wh = _warehouse(spark, data_dir, "list_tables")
    backfill(wh, _landed(spark, data_dir))
    return wh.list_tables()


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.daily_spend(_fact(spark, data_dir))


DAILY_SPEND_SQL = """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS users, sum(line_total) AS spend, CAST(sum(quantity) AS BIGINT) AS items
FROM order_lines GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of landing, how long landed files waited for their first load."""
    return warehouse.load_latency(_landed(spark, data_dir), _ledger(spark, data_dir))


def order_lookup(spark: SparkSession, data_dir: str, order_ids: tuple = (1000007, 1000011, 1000023)) -> DataFrame:
    """All lines of some orders by their numbers, from a fact table stored for such lookups."""
    folder = f"{new_run_dir(spark, 'order_lookup')}/orders_fact"
    clustering.write_clustered(_fact(spark, data_dir), folder)
    return clustering.order_lines_of(spark, folder, list(order_ids))


ORDER_LOOKUP_SQL = """
SELECT mongodb_id, order_id, user_id, amount, status, product_id, product_name, quantity, price, line_total,
       created_at, updated_at, processed_at
FROM order_lines WHERE order_id IN (1000007, 1000011, 1000023)
"""


def warehouse_connector(spark: SparkSession, data_dir: str, target_format: str = "parquet", options: dict[str, str] | None = None,
                        fact_table: str = "orders_fact", summary_table: str = "orders_summary") -> DataFrame:
    """Load the pending files into an external warehouse; returns its fact rows.

    Without ``options`` for a connector, a new folder of files takes its place.
    """
    ledger = _warehouse(spark, data_dir, "warehouse_connector")
    target = external.ExternalTarget(spark, target_format, options or {"path": f"{ledger.root}/external"})
    wh = external.ExternalWarehouse(target, ledger, fact_table, summary_table)
    wh.load(_landed(spark, data_dir))
    return wh.fact()


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of each starting month who order again in later months, and what they spend."""
    return facts.user_cohorts(_fact(spark, data_dir))


USER_COHORTS_SQL = """
WITH rows AS (
  SELECT *, date_trunc('month', created_at AT TIME ZONE 'UTC') AS month,
         date_trunc('month', min(created_at) OVER (PARTITION BY user_id) AT TIME ZONE 'UTC') AS cohort
  FROM order_lines WHERE user_id IS NOT NULL AND created_at IS NOT NULL
), sizes AS (SELECT cohort, count(DISTINCT user_id) AS everyone FROM rows GROUP BY cohort)
SELECT cohort AT TIME ZONE 'UTC' AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_later,
       count(DISTINCT user_id) AS users, count(DISTINCT user_id) / any_value(everyone) AS retention,
       count(DISTINCT mongodb_id) AS orders, sum(line_total) AS spend
FROM rows JOIN sizes USING (cohort) GROUP BY cohort, month
"""


def active_user_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users, orders and returning users of each month, from stored daily summaries."""
    folder = f"{new_run_dir(spark, 'active_user_estimates')}/daily_activity"
    activity.daily_activity(_fact(spark, data_dir)).write.parquet(folder)
    return activity.monthly_activity(spark.read.parquet(folder))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, with their lift."""
    return facts.bought_together(_fact(spark, data_dir))


BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT mongodb_id, product_id FROM order_lines WHERE mongodb_id IS NOT NULL AND product_id IS NOT NULL
), orders AS (
  SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id
), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.mongodb_id = b.mongodb_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_both, a.n AS orders_a, b.n AS orders_b,
       orders_both * (SELECT count(DISTINCT mongodb_id) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN orders a ON a.product_id = product_a JOIN orders b ON b.product_id = product_b
"""


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild orders_fact from the landed files with every order line once; returns its rows."""
    return _warehouse(spark, data_dir, "warehouse_rebuild").rebuild(_landed(spark, data_dir))


WAREHOUSE_REBUILD_SQL = """
WITH per_file AS (
  SELECT mongodb_id, order_id, user_id, amount, status, product_id, product_name, quantity, price, line_total,
         created_at, updated_at, processed_at, file_path, count(*) AS n
  FROM order_lines WHERE suffix(file_path, '.parquet') GROUP BY ALL
), kept AS (
  SELECT * EXCLUDE (file_path, n), max(n) AS n FROM per_file GROUP BY ALL
)
SELECT * EXCLUDE (n, copy) FROM (SELECT *, unnest(range(n)) AS copy FROM kept)
"""


def landed_file_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge small landed files into few large ones; returns the merged folder's rows and load state."""
    return compaction.compact(_landed(spark, data_dir), _warehouse(spark, data_dir, "landed_file_compaction"))
