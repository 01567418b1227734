"""Jobs over the services' logs (``service_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.operators import incidents, logs
from ordertide.session import new_run_dir
from ordertide.sources.tables import read_table


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_logs")


def log_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_triage(_logs(spark, data_dir))


def log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_report(_logs(spark, data_dir))


def service_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.service_rule_match(_logs(spark, data_dir))


def log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each service was failing, for how long, and which others failed around the same time."""
    return incidents.log_incidents(_logs(spark, data_dir))


def collect_logs(service_logs: DataFrame, out_dir: str,
                 rules: tuple[logs.TriageRule, ...] = logs.DEFAULT_RULES) -> DataFrame:
    """Triage every service's lines, write the kept lines per service and the report.

    Kept lines go to ``out_dir/kept`` partitioned by service; the report, with a
    flag for services that kept no line, goes to ``out_dir/report``.  The folders
    must not exist yet; nothing already there is replaced.  The triage is
    computed once and read back for both.
    """
    spark = service_logs.sparkSession
    triaged = logs.triage(service_logs, rules)
    triaged.write.mode("errorifexists").parquet(f"{out_dir}/triaged")
    stored = spark.read.parquet(f"{out_dir}/triaged")
    # Rebalancing by service lets adaptive execution split a service with most of the
    # lines over several tasks while keeping each service's files together.
    (stored.where("kept").select("service", "rule", "logged_at", "line").hint("rebalance", "service")
     .write.mode("errorifexists").partitionBy("service").parquet(f"{out_dir}/kept"))
    report = (stored.groupBy("service", "rule").agg(
        *logs.report_aggregates()).select("service", "rule", "total_lines", "kept_lines", "has_lines"))
    report.write.mode("errorifexists").parquet(f"{out_dir}/report")
    kept = stored.select("rule", "logged_at", "line", "service").schema  # given, since there may be no file
    return spark.read.schema(kept).parquet(f"{out_dir}/kept").select("service", "rule", "logged_at", "line")


def log_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole log job: kept lines per service and a report, written to a new folder."""
    return collect_logs(_logs(spark, data_dir), new_run_dir(spark, "log_collection"))
