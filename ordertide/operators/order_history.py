"""Every version of each order document with the period in which it was valid.

A document's records are brought together and sorted by Spark and folded as a stream:
a task holds one document and one batch of records at a time, however long a history is.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.operators.capture import DEFAULT_COLLECTION, DEFAULT_DATABASE, insert_data, removed_fields, updated_fields_text
from ordertide.operators.current_state import remove_path, set_path, state_records

_VERSION = pa.schema([("resume_token", pa.string()), ("document_key", pa.string()), ("version", pa.int64()),
                      ("operation", pa.string()), ("document", pa.string()), ("valid_from", pa.int64()),
                      ("valid_to", pa.int64())])
_BATCH_CHARS = 16_000_000

# Executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def versions(records: Iterable[tuple]) -> Iterator[tuple]:
    """Versions of documents from their records, which come sorted by document and feed position.

    A record is (document key, time, token, operation, whole document, changed fields, removed fields).
    """
    key = text = doc = current = None
    version = 0
    for record_key, at, token, operation, whole, fields, removed in records:
        if record_key != key:
            if current:
                yield *current, None
            key, text, current, version = record_key, None, None, 0
        if operation != "update":
            text, doc = whole, None
        elif text is None:
            continue
        elif fields != "{}" or removed:
            doc = json.loads(text) if doc is None else doc
            if isinstance(doc, dict):
                for path, value in json.loads(fields).items():
                    set_path(doc, path.split("."), value)
                for path in removed:
                    if path is not None:
                        remove_path(doc, path.split("."))
                text = json.dumps(doc, ensure_ascii=False)
        if current:
            yield *current, at
        current = None
        if text is not None:
            version += 1
            current = (token, key, version, operation, text, at)
    if current:
        yield *current, None


def _version_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _VERSION)], schema=_VERSION)

    rows, size = [], 0
    for row in versions(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
        rows.append(row)
        size += len(row[4]) + 100
        if size > _BATCH_CHARS:
            yield flush(rows)
            rows, size = [], 0
    if rows:
        yield flush(rows)


def order_history(records: DataFrame, database: str = DEFAULT_DATABASE, collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """One row per insert, replace and update of a present document, in feed order.

    ``valid_to`` is the time of the document's next version or of its deletion, null for
    the current version.  Version numbers go on after a deletion.
    """
    change = F.col("updateDescription")
    steps = state_records(records, database, collection).select(
        "document_key", F.unix_micros("cluster_time").alias("at"), "resume_token", "op",
        F.when(F.col("op").isin("insert", "replace"), insert_data(F.col("fullDocument"))).alias("whole"),
        F.when(F.col("op") == "update", updated_fields_text(change)).alias("fields"), removed_fields(change).alias("removed"))
    found = (steps.repartition("document_key").sortWithinPartitions("document_key", "at", "resume_token")
             .mapInArrow(_version_batches, "resume_token string, document_key string, version bigint, operation string, "
                                           "document string, valid_from bigint, valid_to bigint"))
    return found.withColumns({c: F.timestamp_micros(c) for c in ("valid_from", "valid_to")})
