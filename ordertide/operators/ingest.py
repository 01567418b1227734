"""Ingest of order files: validate, type, default timestamps, assign ids, store, raise changes.

A drop folder holds one JSON order per file.  Each file is one row (file_path,
content); validity is decided per row, so one bad file never stops the others and
is quarantined with a reason.  Documents keep every field of the file: defaults
and ids are spliced into the JSON text rather than re-encoding it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.documents import parse_order
from ordertide.functions.json import has_key, is_strict_object, json_string_literal
from ordertide.functions.timestamps import iso_utc_text, parse_utc_timestamp, run_time
from ordertide.operators.capture import DEFAULT_COLLECTION, DEFAULT_DATABASE
from ordertide.operators.events import explode_items, fact_rows
from ordertide.schemas import FACT_COLUMNS

_WS = r"[ \t\r\n]"


def _trimmed(content: Column) -> Column:
    return F.regexp_replace(content, rf"^{_WS}+|{_WS}+$", "")


def rejection_reason(content: Column) -> Column:
    """Why a file cannot be ingested, or null when it is one strict JSON object."""
    body = _trimmed(content)
    return (F.when(content.isNull() | (F.length(body) == 0), F.lit("empty file"))
            .when(is_strict_object(content), F.lit(None))
            .when(content.startswith("﻿"), F.lit("byte-order mark before the JSON text"))
            .when(body.startswith("["), F.lit("JSON array, not an object"))
            .when(~body.startswith("{"), F.lit("not JSON: plain text or another JSON value"))
            .when(F.try_parse_json(body).isNotNull(), F.lit("text after the JSON object"))
            .otherwise(F.lit("malformed JSON object: truncated, trailing comma or bad syntax")))


def classify_files(files: DataFrame) -> DataFrame:
    """Every file with ``reason`` (null when valid)."""
    return files.withColumn("reason", rejection_reason(F.col("content")))


def rejected_order_files(files: DataFrame) -> DataFrame:
    return classify_files(files).where(F.col("reason").isNotNull()).select("file_path", "reason")


def valid_files(files: DataFrame) -> DataFrame:
    return classify_files(files).where(F.col("reason").isNull()).drop("reason")


def order_file_scan(files: DataFrame) -> DataFrame:
    """Typed order rows of the valid files; fields of the wrong JSON type read as null."""
    valid = valid_files(files)
    return valid.select("file_path", F.explode(F.array(parse_order(F.col("content")))).alias("o")).select(
        "file_path", "o._id", "o.order_id", "o.user_id", "o.amount", "o.status", "o.items",
        "o.created_at", "o.updated_at")


def document_id(file_path: Column, content: Column) -> Column:
    """24 lowercase hex digits that depend only on the file's path and content."""
    return F.substring(F.sha2(F.concat_ws("\u0000", file_path, content), 256), 1, 24)


def _stamped(valid: DataFrame, now: Column | None) -> DataFrame:
    """Valid files with their own fields, the run time, key tests and the id."""
    typed = parse_order(F.col("content"))
    return valid.select(
        "file_path", "content", typed.alias("o"), iso_utc_text(run_time(now)).alias("run_text"),
        run_time(now).alias("run_ts"),
        has_key(F.col("content"), "created_at").alias("has_created"),
        has_key(F.col("content"), "updated_at").alias("has_updated"),
        document_id(F.col("file_path"), F.col("content")).alias("derived_id"))


def default_timestamps(files: DataFrame, now: Column | None = None) -> DataFrame:
    """created_at and updated_at: kept when the key is present (even as null), else the run time."""
    s = _stamped(valid_files(files), now)
    return s.select(
        "file_path",
        F.when(F.col("has_created"), F.col("o.created_at")).otherwise(F.col("run_text")).alias("created_at"),
        F.when(F.col("has_updated"), F.col("o.updated_at")).otherwise(F.col("run_text")).alias("updated_at"),
        (~F.col("has_created")).alias("created_defaulted"),
        (~F.col("has_updated")).alias("updated_defaulted"))


def order_ids(files: DataFrame) -> DataFrame:
    """Document id per valid file: its own ``_id``, else one derived from path and content."""
    s = _stamped(valid_files(files), None)
    return s.select("file_path", F.coalesce(F.col("o._id"), F.col("derived_id")).alias("_id"),
                    "o.order_id", F.col("o._id").isNotNull().alias("had_id"))


def documents(files: DataFrame, now: Column | None = None) -> DataFrame:
    """The stored document per valid file: every field kept, absent stamps and id added."""
    s = _stamped(valid_files(files), now)
    body = _trimmed(F.col("content"))
    additions = F.concat_ws(
        ",",
        F.when(~F.col("has_created"), F.concat(F.lit('"created_at":'), json_string_literal(F.col("run_text")))),
        F.when(~F.col("has_updated"), F.concat(F.lit('"updated_at":'), json_string_literal(F.col("run_text")))),
        F.when(F.col("o._id").isNull(), F.concat(F.lit('"_id":'), json_string_literal(F.col("derived_id")))))
    empty_object = F.size(F.json_object_keys(body)) == 0
    opened = F.expr(r"regexp_replace(b, '\\}$', '')")
    document = (F.when(F.length(additions) == 0, body)
                .when(empty_object, F.concat(F.lit("{"), additions, F.lit("}")))
                .otherwise(F.concat(opened, F.lit(","), additions, F.lit("}"))))
    return (s.withColumn("b", body)
            .select("file_path", F.coalesce(F.col("o._id"), F.col("derived_id")).alias("_id"),
                    document.alias("document"), "run_ts"))


def insert_changes(docs: DataFrame, database: str = DEFAULT_DATABASE,
                   collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """One raw insert change record per stored document, in the change-feed layout."""
    key = F.when(F.col("_id").rlike("^[0-9a-f]{24}$"),
                 F.concat(F.lit('{"$oid": "'), F.col("_id"), F.lit('"}'))).otherwise(json_string_literal(F.col("_id")))
    token = F.upper(F.concat(F.date_format("run_ts", "yyyyMMddHHmmssSSSSSS"), F.col("_id")))
    return docs.select(
        token.alias("resume_token"), F.col("run_ts").alias("cluster_time"),
        F.lit("insert").alias("operationType"),
        F.struct(F.lit(database).alias("db"), F.lit(collection).alias("coll")).alias("ns"),
        F.struct(key.alias("_id")).alias("documentKey"),
        F.col("document").alias("fullDocument"),
        F.lit(None).cast("struct<updatedFields:string,removedFields:array<string>>").alias("updateDescription"))


def order_files_to_lines(files: DataFrame, now: Column | None = None) -> DataFrame:
    """Fact rows straight from order files: each valid file is one inserted order."""
    s = _stamped(valid_files(files), now)
    orders = s.select(
        F.coalesce(F.col("o._id"), F.col("derived_id")).alias("mongodb_id"),
        "o.order_id", "o.user_id", "o.amount", "o.status", "o.items",
        F.when(F.col("has_created"), parse_utc_timestamp(F.col("o.created_at")))
        .otherwise(F.col("run_ts")).alias("created_at"),
        F.when(F.col("has_updated"), parse_utc_timestamp(F.col("o.updated_at")))
        .otherwise(F.col("run_ts")).alias("updated_at"),
        F.col("run_ts").alias("processed_at"))
    return fact_rows(explode_items(orders)).select(*FACT_COLUMNS)
