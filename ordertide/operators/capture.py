"""Change capture: from raw change-feed records to uniform change envelopes.

A record of the watched collection whose operation is insert, update or delete
becomes one JSON envelope: five header fields, then the payload of its operation.
Documents travel as Extended JSON text and are normalised on the text, so unknown
fields, key order and number forms survive exactly.  Everything is a narrow,
per-record projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.documents import parse_order
from ordertide.functions.extended_json import normalize_extended_json
from ordertide.functions.timestamps import iso_utc_text, parse_utc_timestamp, run_time
from ordertide.operators.events import explode_items, fact_rows
from ordertide.schemas import FACT_COLUMNS

DEFAULT_DATABASE = "etl_db"
DEFAULT_COLLECTION = "orders"
CAPTURED_OPERATIONS = ("insert", "update", "delete")

_OID_TEXT = r'^\s*\{\s*"\$oid"\s*:\s*"([^"\\]*)"\s*\}\s*$'


def change_feed_source(records: DataFrame, database: str = DEFAULT_DATABASE,
                       collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Records of one watched namespace (exact, case-sensitive), every operation kept."""
    return records.where((F.col("ns.db") == database) & (F.col("ns.coll") == collection))


def operation_filter(records: DataFrame, database: str = DEFAULT_DATABASE,
                     collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Insert, update and delete records of the watched namespace; all others drop."""
    return change_feed_source(records, database, collection).where(
        F.col("operationType").isin(*CAPTURED_OPERATIONS))


def document_key_text(key: Column) -> Column:
    """Text of a document key: the hex of an object id, the plain value otherwise."""
    oid = F.regexp_extract(key, _OID_TEXT, 1)
    as_json_scalar = F.from_json(F.concat(F.lit("["), key, F.lit("]")), "array<string>")[0]
    return (F.when(key.isNull(), None)
            .when(key.rlike(_OID_TEXT), oid)
            .otherwise(F.coalesce(as_json_scalar, key)))


def envelope_header(kept: DataFrame, now: Column | None = None) -> DataFrame:
    """The five header fields: operation, capture time, database, collection, document key."""
    return kept.select("resume_token", *_header_columns(now))


def normalize_document(records: DataFrame) -> DataFrame:
    """fullDocument with object ids and dates as plain strings, for every record that has one."""
    return (records.where(F.col("fullDocument").isNotNull())
            .select("resume_token", normalize_extended_json(F.col("fullDocument")).alias("document")))


def insert_data(full_document: Column) -> Column:
    """The insert payload: the normalised document, ``{}`` when there is none."""
    return F.coalesce(normalize_extended_json(full_document), F.lit("{}"))


def updated_fields_text(update_description: Column) -> Column:
    """Normalised JSON object of changed paths, ``{}`` when missing."""
    return F.coalesce(normalize_extended_json(update_description.getField("updatedFields")), F.lit("{}"))


def removed_fields(update_description: Column) -> Column:
    return F.coalesce(update_description.getField("removedFields"), F.array().cast("array<string>"))


def insert_payload(kept: DataFrame) -> DataFrame:
    return (kept.where(F.col("operationType") == "insert")
            .select("resume_token", insert_data(F.col("fullDocument")).alias("data")))


def update_payload(kept: DataFrame) -> DataFrame:
    """Changed fields by path (dotted paths stay one key) and removed field names."""
    desc = F.col("updateDescription")
    return (kept.where(F.col("operationType") == "update")
            .select("resume_token",
                    F.coalesce(F.from_json(updated_fields_text(desc), "map<string,string>"),
                               F.create_map().cast("map<string,string>")).alias("updated_fields"),
                    removed_fields(desc).alias("removed_fields")))


def _header_columns(now: Column | None) -> list[Column]:
    return [F.col("operationType").alias("operation"),
            iso_utc_text(run_time(now)).alias("timestamp"),
            F.col("ns.db").alias("database"),
            F.col("ns.coll").alias("collection"),
            document_key_text(F.col("documentKey._id")).alias("document_key")]


def change_envelope(kept: DataFrame, now: Column | None = None) -> DataFrame:
    """The complete envelope per kept record, as the JSON text written to the topic.

    The header is encoded with nulls kept; the payload is spliced in as JSON text,
    so documents are written exactly as normalised.
    """
    header_json = F.to_json(F.struct("operation", "timestamp", "database", "collection", "document_key"),
                            {"ignoreNullFields": "false"})
    desc = F.col("updateDescription")
    payload = (F.when(F.col("operationType") == "insert",
                      F.concat(F.lit(',"data":'), insert_data(F.col("fullDocument"))))
               .when(F.col("operationType") == "update",
                     F.concat(F.lit(',"updated_fields":'), updated_fields_text(desc),
                              F.lit(',"removed_fields":'), F.to_json(removed_fields(desc))))
               .otherwise(F.lit(',"data":null')))
    with_header = kept.select("resume_token", "operationType", "fullDocument", "updateDescription",
                              *_header_columns(now))
    return (with_header.withColumn("h", header_json)
            .select("resume_token",
                    F.concat(F.expr("substring(h, 1, length(h) - 1)"), payload, F.lit("}")).alias("value")))


def delete_payload(kept: DataFrame, now: Column | None = None) -> DataFrame:
    """Delete envelopes as tombstones: the key, and whether 'data' is written as JSON null."""
    deletes = kept.where(F.col("operationType") == "delete")
    envelopes = change_envelope(deletes, now)
    has_null_data = (F.array_contains(F.json_object_keys("value"), "data")
                     & F.get_json_object("value", "$.data").isNull())
    return envelopes.select("resume_token", F.get_json_object("value", "$.document_key").alias("document_key"),
                            has_null_data.alias("has_null_data"))


def change_operation_counts(records: DataFrame, database: str = DEFAULT_DATABASE,
                            collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Records and distinct documents per namespace and operation, and whether capture keeps them."""
    return (records.groupBy(F.col("ns.db").alias("db"), F.col("ns.coll").alias("coll"),
                            F.col("operationType").alias("operation_type"))
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("documentKey._id").alias("documents"))
            .withColumn("kept", F.coalesce((F.col("db") == database) & (F.col("coll") == collection)
                                           & F.col("operation_type").isin(*CAPTURED_OPERATIONS), F.lit(False))))


def document_lines(documents: DataFrame, document: str = "document", now: Column | None = None,
                   normalised: bool = False) -> DataFrame:
    """Fact rows of order documents held as JSON text, one row per item."""
    text = F.col(document) if normalised else normalize_extended_json(F.col(document))
    orders = documents.select(F.explode(F.array(parse_order(text))).alias("d")).select(
        F.col("d._id").alias("mongodb_id"), "d.order_id", "d.user_id", "d.amount", "d.status", "d.items",
        parse_utc_timestamp(F.col("d.created_at")).alias("created_at"),
        parse_utc_timestamp(F.col("d.updated_at")).alias("updated_at"),
        run_time(now).alias("processed_at"))
    return fact_rows(explode_items(orders)).select(*FACT_COLUMNS)


def change_feed_to_lines(records: DataFrame, now: Column | None = None, database: str = DEFAULT_DATABASE,
                         collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Fact rows straight from the change feed: inserted documents, one row per item."""
    inserts = change_feed_source(records, database, collection).where(
        (F.col("operationType") == "insert") & F.col("fullDocument").isNotNull())
    return document_lines(inserts, "fullDocument", now)
