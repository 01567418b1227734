"""How many users ordered in a period and how many of them came back, from small daily summaries.

A day's summary holds its number of fact rows and a theta sketch each of its users and
orders.  Sketches can be united and intersected, so any period of whole days is answered
without reading a fact row again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions.timestamps import utc_day

# Each sketch keeps 2**14 hashes at most (128 KB): estimates are off by 0.8% as a rule.
ENTRIES = 14


def daily_activity(fact: DataFrame) -> DataFrame:
    """One row per UTC day of order creation; rows without a creation time take no part.

    Sketches are merged per task before the shuffle, so a busy day sends little.
    """
    return (fact.where("created_at IS NOT NULL").groupBy(utc_day(F.col("created_at")).alias("day"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.theta_sketch_agg("user_id", ENTRIES).alias("users"),
                 F.theta_sketch_agg("order_id", ENTRIES).alias("orders")))


def _estimates(united: DataFrame, *names: str) -> DataFrame:
    """Estimates from the sketches of a period's ``users`` and ``orders`` and of all users ``before``."""
    def number(sketch: Column) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    so_far = F.when(F.col("before").isNull(), F.col("users")).when(F.col("users").isNull(), F.col("before")).otherwise(
        F.theta_union("users", "before", ENTRIES))
    return united.select(*names, "line_count", number(F.col("users")).alias("users"), number(F.col("orders")).alias("orders"),
                         number(so_far).alias("users_so_far"), number(F.theta_intersection("users", "before")).alias("returning_users"))


def activity_between(daily: DataFrame, first: date, last: date) -> DataFrame:
    """One row about the days ``first`` to ``last``: their lines, users and orders, all users up to ``last``, and users who came back."""
    inside = F.col("day") >= F.lit(first)
    return _estimates(daily.where(F.col("day") <= F.lit(last)).agg(
        F.coalesce(F.sum(F.when(inside, F.col("line_count"))), F.lit(0)).alias("line_count"),
        *[F.theta_union_agg(F.when(inside, F.col(x)), ENTRIES).alias(x) for x in ("users", "orders")],
        F.theta_union_agg(F.when(~inside, F.col("users")), ENTRIES).alias("before")))


def monthly_activity(daily: DataFrame) -> DataFrame:
    """The same for every UTC month with rows; ``month`` is its first moment."""
    day = F.col("day")
    month = F.make_timestamp(F.year(day), F.month(day), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    months = daily.groupBy(month.alias("month")).agg(F.sum("line_count").alias("line_count"), *[
        F.theta_union_agg(x, ENTRIES).alias(x) for x in ("users", "orders")])
    # One row per month: few enough for one task.
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return _estimates(months.withColumn("before", F.theta_union_agg("users", ENTRIES).over(earlier)), "month")
