"""When each service was failing, and which others failed around the same time.

Failing lines are first counted per service and time slot as long as the allowed gap.
Lines in one slot always belong together, so incidents are put together from slots, and
a service that logs millions of failures costs no more than one that logs a few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.operators.logs import DEFAULT_RULES, LOG_TRIAGE_SQL, TriageRule, log_triage

FAILING = "(?i)error|fail"


def log_incidents(logs: DataFrame, gap_minutes: int = 30, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per incident: kept lines of a service that tell of errors, each at most ``gap_minutes`` after the one before.

    ``also_failing`` lists the other services with such a line during the incident or up to
    ``gap_minutes`` before or after it.  Lines without a time are left out.
    """
    gap = gap_minutes * 60_000_000
    at = F.unix_micros("logged_at")
    slots = (log_triage(logs, rules).where(F.col("line").rlike(FAILING) & F.col("logged_at").isNotNull())
             .groupBy("service", (at - F.pmod(at, F.lit(gap))).alias("slot"))
             .agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("lines")))
    in_order = Window.partitionBy("service").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True))
    incidents = (slots.withColumn("starts", starts).withColumn("number", F.count_if("starts").over(in_order))
                 .groupBy("service", "number")
                 .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("lines").alias("lines")))
    # The time around an incident spans two slots or more, so a slot's first and last line tell whether it has one in it.
    low, high = F.col("started") - gap, F.col("ended") + gap
    around = incidents.select("service", "number", low.alias("low"), high.alias("high"), F.explode(
        F.sequence(low - F.pmod(low, F.lit(gap)), high - F.pmod(high, F.lit(gap)), F.lit(gap))).alias("slot"))
    others = slots.select(F.col("service").alias("other"), "slot", "first", "last")
    also = (around.join(others, "slot").where("other <> service AND last >= low AND first <= high")
            .groupBy("service", "number").agg(F.sort_array(F.collect_set("other")).alias("also_failing")))
    return incidents.join(also, ["service", "number"], "left").select(
        "service", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("ended").alias("ended_at"), "lines",
        F.coalesce("also_failing", F.array().cast("array<string>")).alias("also_failing"))


# Reference SQL (DuckDB) for the default rules and a gap of 30 minutes.
LOG_INCIDENTS_SQL = f"""
WITH failing AS (
  SELECT service, logged_at FROM ({LOG_TRIAGE_SQL}) WHERE logged_at IS NOT NULL AND regexp_matches(line, '(?i)error|fail')),
marked AS (
  SELECT *, coalesce(logged_at - lag(logged_at) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM failing WINDOW w AS (PARTITION BY service ORDER BY logged_at)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY service ORDER BY logged_at ROWS UNBOUNDED PRECEDING) AS number
  FROM marked),
incidents AS (
  SELECT service, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS lines
  FROM numbered GROUP BY service, number)
SELECT *, coalesce((SELECT list(DISTINCT f.service ORDER BY f.service) FROM failing f WHERE f.service <> i.service
    AND f.logged_at BETWEEN i.started_at - INTERVAL 30 MINUTE AND i.ended_at + INTERVAL 30 MINUTE), []) AS also_failing
FROM incidents i
"""
