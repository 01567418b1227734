"""Questions over the fact table of order lines.

Every row of the fact table counts, repeated rows included: spend always comes
from line_total, never from the order header amount, and nothing is de-duplicated
unless a query says so.  Distinct counts per user use Spark's two-phase distinct
aggregation, which first groups by (user, order) and so spreads a heavy user over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.money import money_text
from ordertide.functions.timestamps import run_time, utc_day, utc_month
from ordertide.operators.ranking import with_position
from ordertide.schemas import FACT_COLUMNS


def spend_order() -> list[Column]:
    """Total amount descending with nulls last, then user id ascending with null last."""
    return [F.col("total_amount").desc_nulls_last(), F.col("user_id").asc_nulls_last()]


def user_summary(fact: DataFrame, now: Column | None = None) -> DataFrame:
    """Per user: distinct orders, spend, items and latest order time, ordered by spend."""
    return (fact.groupBy("user_id")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.sum("line_total").alias("total_amount"),
                 F.sum("quantity").cast("bigint").alias("total_items"),
                 F.max("created_at").alias("last_order_date"))
            .withColumn("computed_at", run_time(now))
            .orderBy(*spend_order()))


def orders_by_user(fact: DataFrame) -> DataFrame:
    """Distinct orders and total spend per user, ordered by spend."""
    return (fact.groupBy("user_id")
            .agg(F.countDistinct("order_id").alias("num_orders"),
                 F.sum("line_total").alias("total_spent"))
            .orderBy(F.col("total_spent").desc_nulls_last(), F.col("user_id").asc_nulls_last()))


def fact_row_count(fact: DataFrame) -> DataFrame:
    """Every row of the fact table, repeated rows included."""
    return fact.agg(F.count(F.lit(1)).alias("total_rows"))


def spend_ranking(fact: DataFrame) -> DataFrame:
    """Users by spend with a stable position 1, 2, 3 ...; ties go to the lower user id."""
    ranked = with_position(
        orders_by_user(fact),
        [F.col("total_spent").desc_nulls_last(), F.col("user_id").asc_nulls_last()])
    return ranked.select("position", "user_id", "num_orders", "total_spent")


def top_users(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` users of a summary by spend, with their rank."""
    top = summary.orderBy(*spend_order()).limit(k)
    # At most k rows reach this window, so one task is enough.
    return top.select(
        F.row_number().over(Window.orderBy(*spend_order())).alias("rank"),
        "user_id", "total_orders", "total_amount").orderBy("rank")


def summary_preview(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` rows of a summary in its order, all columns."""
    return summary.orderBy(*spend_order()).limit(k)


SAMPLE_COLUMNS = ["order_id", "user_id", "product_name", "quantity", "price", "line_total"]


def sample_orders(fact: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` fact rows in a total order of six columns, nulls first."""
    return (fact.select(*SAMPLE_COLUMNS)
            .orderBy(*[F.col(c).asc_nulls_first() for c in SAMPLE_COLUMNS]).limit(k))


def replayed_lines(landed: DataFrame) -> DataFrame:
    """Fact rows landed in more than one file by retried micro-batches.

    Rows equal in all 13 fact columns (null equal to null) form a group; a group
    spread over two or more files is reported with its copies and files.
    """
    return (landed.groupBy(*FACT_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file_path").alias("file_count"))
            .where(F.col("file_count") > 1))


def amount_mismatch(landed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Orders whose header amount differs from the sum of their line totals.

    Each document counts once: only its rows in the first file (by path text) that
    holds it are used, so replayed copies do not double its lines.
    """
    per_file = (landed.where(F.col("mongodb_id").isNotNull())
                .groupBy("mongodb_id", "file_path")
                .agg(F.max("amount").alias("amount"), F.sum("line_total").alias("line_sum"),
                     F.max("order_id").alias("order_id")))
    first = (per_file.groupBy("mongodb_id")
             .agg(F.min_by(F.struct("order_id", "amount", "line_sum"), F.col("file_path")).alias("o"))
             .select("mongodb_id", "o.*"))
    difference = F.col("amount") - F.col("line_sum")
    return (first.withColumn("difference", difference)
            .where(F.col("amount").isNull() | F.col("line_sum").isNull()
                   | (F.abs(difference) > tolerance))
            .select("mongodb_id", "order_id", "amount", "line_sum", "difference"))


def product_name_variants(fact: DataFrame) -> DataFrame:
    """Products sold under two or more distinct names, names sorted by code point.

    The name sets are combined per partition before the shuffle, so a product with
    very many lines sends only its few names.
    """
    return (fact.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.array_sort(F.collect_set("product_name")).alias("names"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("name_count", F.size("names"))
            .where(F.col("name_count") >= 2)
            .select("product_id", "names", "name_count", "lines"))


def batch_stats(batch: DataFrame, key: str = "processed_at") -> DataFrame:
    """Rows, distinct orders and products, total and mean line total per micro-batch."""
    return (batch.groupBy(key)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("order_id").alias("order_count"),
                 F.countDistinct("product_id").alias("product_count"),
                 F.sum("line_total").alias("total_amount"),
                 F.avg("line_total").alias("avg_amount")))


PREVIEW_ORDER = ["order_id", "product_id", "quantity", "price", "mongodb_id", "product_name", "file_path"]


def batch_preview(landed: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of each micro-batch with money as text, and how many remain.

    The row_number filter becomes a per-partition group limit before the shuffle,
    so a very large batch sends only its first rows.
    """
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER if c in landed.columns]
    ranked = (landed.withColumn("position", F.row_number().over(
        Window.partitionBy("processed_at").orderBy(*order)))
        .where(F.col("position") <= k))
    sizes = landed.groupBy("processed_at").agg(F.count(F.lit(1)).alias("_rows"))
    return (ranked.join(sizes, "processed_at")
            .select("processed_at", F.col("position").cast("int").alias("position"), "order_id",
                    "product_name", "quantity", money_text(F.col("price")).alias("price_text"),
                    money_text(F.col("line_total")).alias("line_total_text"),
                    F.greatest(F.col("_rows") - k, F.lit(0)).cast("bigint").alias("remaining")))


def fact_table(landed: DataFrame) -> DataFrame:
    """The 13 fact columns of landed lines, without the file that holds them."""
    return landed.select(*FACT_COLUMNS)


def daily_spend(fact: DataFrame) -> DataFrame:
    """Per UTC day of order creation: lines, distinct orders and users, spend and items.

    Rows without a creation time form one null day.  Distinct counts use the
    two-phase aggregation, so a busy day is spread over many tasks.
    """
    day = F.to_date(F.to_utc_timestamp(F.col("created_at"), F.current_timezone())).alias("day")
    return (fact.groupBy(day)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("user_id").alias("users"),
                 F.sum("line_total").alias("spend"),
                 F.sum("quantity").cast("bigint").alias("items"))
            .orderBy(F.col("day").asc_nulls_last()))


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products in one order, and how much more often than by chance (lift).

    An order is one document id and holds each product once, so identical items and
    batches landed twice count once.  Lift is 1 for products bought independently.
    """
    baskets = (fact.where(F.col("mongodb_id").isNotNull() & F.col("product_id").isNotNull())
               .select("mongodb_id", "product_id").distinct())
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    all_orders = baskets.agg(F.countDistinct("mongodb_id")).scalar()
    pairs = (baskets.withColumnRenamed("product_id", "product_a")
             .join(baskets.withColumnRenamed("product_id", "product_b"), "mongodb_id")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both")))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * all_orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift")))


def lines_once(landed: DataFrame) -> DataFrame:
    """Fact rows without the copies that a batch left when it landed again in other files.

    Equal rows inside one file are identical items and stay, so each group of equal
    rows keeps as many as the one file that holds most of them.
    """
    return (landed.groupBy(*FACT_COLUMNS, "file_path").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy(*FACT_COLUMNS).agg(F.max("copies").alias("copies"))
            .select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select(*FACT_COLUMNS))


def user_cohorts(fact: DataFrame) -> DataFrame:
    """Per starting month of users and later month: users with orders, their share of the cohort, orders and spend.

    Rows are combined per user, month and document before they meet the users' first
    months, so a heavy user is spread over many tasks.
    """
    rows = fact.where("user_id IS NOT NULL AND created_at IS NOT NULL").withColumn("month", utc_month(F.col("created_at")))
    first = rows.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("everyone"))
    cohort, month = utc_day(F.col("cohort_month")), utc_day(F.col("month"))
    return (rows.groupBy("user_id", "month", "mongodb_id").agg(F.sum("line_total").alias("spend"))
            .join(first, "user_id").groupBy("cohort_month", "month")
            .agg(F.countDistinct("user_id").alias("users"), F.countDistinct("mongodb_id").alias("orders"), F.sum("spend").alias("spend"))
            .join(sizes, "cohort_month")
            .select("cohort_month", (12 * (F.year(month) - F.year(cohort)) + F.month(month) - F.month(cohort)).alias("months_later"),
                    "users", (F.col("users") / F.col("everyone")).alias("retention"), "orders", "spend"))
