"""Log triage: classify each service by name, keep its lines that matter, report per service.

The rules are data: a service-name test and include and exclude patterns (Java
regular expressions, matched ignoring ASCII case).  Each rule's patterns are
joined into one expression, so every line is tested with a single regex per side
inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TriageRule:
    name: str
    service_contains: tuple[str, ...]
    includes: tuple[str, ...]
    excludes: tuple[str, ...] = field(default_factory=tuple)


# The seven default rules, in the order they are tried.  The service-name test is a
# case-sensitive substring test; the last rule catches every other service.
DEFAULT_RULES: tuple[TriageRule, ...] = (
    TriageRule("mongo", ("mongo",),
               ("connection", "replica", "initiate", "ready", "waiting", "error", "fail", "warning", "listening")),
    TriageRule("kafka", ("kafka",),
               ("started", "broker", "connect", "topic", "partition", "leader", "error", "fail", "warn", "listening"),
               ("fetching", "adding file", "copied to", "downloading")),
    TriageRule("zookeeper", ("zookeeper",),
               ("binding", "started", "leader", "follower", "session", "connect", "error", "fail", "listening")),
    TriageRule("cdc", ("cdc",),
               ("connect", "watching", "publish", "event", "insert", "update", "delete", "topic", "partition",
                "offset", "error", "fail", "success", "started")),
    TriageRule("spark", ("spark",),
               ("creating spark", "session created", "started", "reading", "writing", "processing", "batch",
                "waiting for data", "error", "fail", "warn", "completed", "fatal"),
               ("downloading", "successful.*jar", "fetching", "copying", "added jar", "added file")),
    TriageRule("bq", ("bq", "bigquery"),
               ("creating", "uploading", "loading", "found", "processing", "table", "bucket", "success", "complete",
                "error", "fail", "warn", "rows", "started", "monitoring")),
    TriageRule("default", (),
               ("error", "fail", "success", "connect", "disconnect", "start", "stop", "ready", "listen", "publish",
                "consume", "insert", "update", "delete", "load", "upload", "created", "completed", "process",
                "exception", "warning"),
               ("debug", "trace", "verbose", "downloading", "fetching file")),
)


def _any_of(patterns: tuple[str, ...]) -> str:
    # (?i) without the Unicode flag ignores ASCII case only; (?s) lets '.*' span any text.
    return "(?is)(" + "|".join(patterns) + ")"


def rule_for(service: Column, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> Column:
    """The first rule whose service-name test matches; a rule with no test matches all."""
    expr = None
    for rule in rules:
        if not rule.service_contains:
            return rule_expr_end(expr, rule.name)
        test = None
        for part in rule.service_contains:
            hit = service.contains(part)
            test = hit if test is None else (test | hit)
        expr = F.when(test, F.lit(rule.name)) if expr is None else expr.when(test, F.lit(rule.name))
    return expr if expr is not None else F.lit(None)


def rule_expr_end(expr: Column | None, name: str) -> Column:
    return F.lit(name) if expr is None else expr.otherwise(F.lit(name))


def keep_line(rule: Column, line: Column, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> Column:
    """True when the line matches one include pattern of its rule and no exclude pattern."""
    expr = None
    for r in rules:
        kept = line.rlike(_any_of(r.includes))
        if r.excludes:
            kept = kept & ~line.rlike(_any_of(r.excludes))
        expr = F.when(rule == r.name, kept) if expr is None else expr.when(rule == r.name, kept)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def triage(logs: DataFrame, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Every log line with its service's rule and whether it is kept."""
    with_rule = logs.withColumn("rule", rule_for(F.col("service"), rules))
    return with_rule.withColumn("kept", keep_line(F.col("rule"), F.col("line"), rules))


def log_triage(logs: DataFrame, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The kept lines, one row per kept line, repeated lines staying repeated."""
    return triage(logs, rules).where("kept").select("service", "rule", "logged_at", "line")


def report_aggregates() -> list[Column]:
    kept = F.count_if("kept")
    return [F.count(F.lit(1)).alias("total_lines"), kept.alias("kept_lines"), (kept > 0).alias("has_lines")]


def log_report(logs: DataFrame, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> DataFrame:
    """Lines and kept lines per service, flagging services that kept none."""
    return (triage(logs, rules).groupBy("service", "rule").agg(*report_aggregates())
            .select("service", "rule", "total_lines", "kept_lines", "has_lines"))


def service_rule_match(logs: DataFrame, rules: tuple[TriageRule, ...] = DEFAULT_RULES) -> DataFrame:
    """The rule chosen for each distinct service name, with its line count."""
    return (logs.groupBy("service").agg(F.count(F.lit(1)).alias("lines"))
            .select("service", rule_for(F.col("service"), rules).alias("rule"), "lines"))


def _sql_rule_case(rules: tuple[TriageRule, ...]) -> str:
    parts = []
    for rule in rules:
        if not rule.service_contains:
            parts.append(f"ELSE '{rule.name}'")
            break
        test = " OR ".join(f"contains(service, '{s}')" for s in rule.service_contains)
        parts.append(f"WHEN {test} THEN '{rule.name}'")
    return "CASE " + " ".join(parts) + " END"


def _sql_kept_case(rules: tuple[TriageRule, ...]) -> str:
    parts = []
    for rule in rules:
        kept = f"regexp_matches(line, '{_any_of(rule.includes)}')"
        if rule.excludes:
            kept += f" AND NOT regexp_matches(line, '{_any_of(rule.excludes)}')"
        parts.append(f"WHEN rule = '{rule.name}' THEN {kept}")
    return "CASE " + " ".join(parts) + " ELSE false END"


# Reference SQL (DuckDB dialect) for triage with the default rules, over service_logs.
LOG_TRIAGE_SQL = f"""
SELECT service, rule, logged_at, line FROM (
  SELECT service, logged_at, line, {_sql_rule_case(DEFAULT_RULES)} AS rule FROM service_logs)
WHERE {_sql_kept_case(DEFAULT_RULES)}
"""

LOG_REPORT_SQL = f"""
SELECT service, rule, count(*) AS total_lines, count(*) FILTER (WHERE kept) AS kept_lines,
       count(*) FILTER (WHERE kept) > 0 AS has_lines
FROM (SELECT service, rule, coalesce({_sql_kept_case(DEFAULT_RULES)}, false) AS kept FROM (
        SELECT service, line, {_sql_rule_case(DEFAULT_RULES)} AS rule FROM service_logs))
GROUP BY service, rule
"""

SERVICE_RULE_MATCH_SQL = f"""
SELECT service, {_sql_rule_case(DEFAULT_RULES)} AS rule, count(*) AS lines FROM service_logs GROUP BY service
"""
