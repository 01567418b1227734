"""Current state of each order document, folded from its change records in feed order.

Only what follows a document's last insert, replace or delete can matter, and a
change to a path is superseded by any later change to that path or to one of its
ancestors.  Array elements are an exception: setting one may lengthen the array, which
removing it later doesn't undo, so both their latest setting and their latest removal
count.  These come from one aggregation, so a document with a very long history is
spread over many tasks and the fold that finally applies the surviving changes to the
document sees at most two changes per path.  That fold is a small Arrow-batched Python
helper, because setting a dotted path inside a schemaless JSON document has no built-in
expression.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordertide.operators.capture import (DEFAULT_COLLECTION, DEFAULT_DATABASE, change_feed_source,
                                         document_key_text, insert_data, updated_fields_text)

_STATE_OPERATIONS = ("insert", "replace", "update", "delete")

# Ship this module's fold to the Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _is_index(segment: str) -> bool:
    return segment.isascii() and segment.isdigit()


def set_path(doc, segments: list[str], value) -> None:
    parent = _parent(doc, segments)
    if parent is None:
        return
    last = segments[-1]
    if isinstance(parent, dict):
        parent[last] = value
    elif isinstance(parent, list) and _is_index(last):
        index = int(last)
        if index < len(parent):
            parent[index] = value
        else:
            parent.extend([None] * (index - len(parent)))
            parent.append(value)


def remove_path(doc, segments: list[str]) -> None:
    parent = _parent(doc, segments)
    last = segments[-1]
    if isinstance(parent, dict):
        parent.pop(last, None)
    elif isinstance(parent, list) and _is_index(last) and int(last) < len(parent):
        parent[int(last)] = None


def _parent(doc, segments: list[str]):
    """The container that holds the path's last segment, or None when it is missing."""
    node = doc
    for seg in segments[:-1]:
        if isinstance(node, dict) and seg in node:
            node = node[seg]
        elif isinstance(node, list) and _is_index(seg) and int(seg) < len(node):
            node = node[int(seg)]
        else:
            return None
    return node if isinstance(node, (dict, list)) else None


def fold_changes(base: str, changes) -> str:
    """Apply path changes, in order, to one JSON document; returns its JSON text."""
    if changes is None or len(changes) == 0:
        return base
    doc = json.loads(base)
    if not isinstance(doc, dict):
        return base
    ordered = sorted(changes, key=lambda c: (c["cluster_time"], c["resume_token"], c["kind"], c["pos"]))
    for change in ordered:
        segments = change["path"].split(".")
        if change["kind"] == 0:
            set_path(doc, segments, json.loads(change["value"]))
        else:
            remove_path(doc, segments)
    return json.dumps(doc, ensure_ascii=False)


@F.pandas_udf(StringType())
def _fold_udf(base: pd.Series, changes: pd.Series) -> pd.Series:
    return pd.Series([None if b is None else fold_changes(b, c) for b, c in zip(base, changes)])


def state_records(records: DataFrame, database: str, collection: str) -> DataFrame:
    """The collection's records that can change a document, with the document's key as text."""
    return (change_feed_source(records, database, collection)
            .where(F.col("operationType").isin(*_STATE_OPERATIONS))
            .select(document_key_text(F.col("documentKey._id")).alias("document_key"),
                    F.col("operationType").alias("op"), "cluster_time", "resume_token",
                    "fullDocument", "updateDescription")
            .where(F.col("document_key").isNotNull()))


def order_current_state(records: DataFrame, database: str = DEFAULT_DATABASE,
                        collection: str = DEFAULT_COLLECTION) -> DataFrame:
    """Live documents after applying each document's changes in feed order.

    insert and replace set the document, update sets and then removes dotted
    paths, delete removes the document; one row per document present at the end.
    """
    recs = state_records(records, database, collection)
    position = F.struct("cluster_time", "resume_token")

    # One row per document: its last insert, replace or delete.
    live = (recs.where(F.col("op") != "update").groupBy("document_key")
            .agg(F.max_by(F.struct("op", "fullDocument", "resume_token"), position).alias("r"),
                 F.max(position).alias("reset_at"))
            .where(F.col("r.op") != "delete")
            .select("document_key", "reset_at", insert_data(F.col("r.fullDocument")).alias("base"),
                    F.col("r.resume_token").alias("reset_token"))
            # Two branches use it, so full documents are shuffled and written once.
            .checkpoint(eager=True))

    updates = recs.where(F.col("op") == "update")
    last_update = updates.groupBy("document_key").agg(F.max(position).alias("last_update"))

    fields = F.from_json(updated_fields_text(F.col("updateDescription")), "map<string,variant>")
    set_paths = F.transform(F.map_entries(fields), lambda e, i: F.struct(
        F.lit(0).alias("kind"), i.alias("pos"), e["key"].alias("path"), F.coalesce(F.to_json(e["value"]), F.lit("null")).alias("value")))
    remove_paths = F.transform(F.col("updateDescription.removedFields"), lambda k, i: F.struct(
        F.lit(1).alias("kind"), i.alias("pos"), k.alias("path"), F.lit(None).cast("string").alias("value")))
    sequence = F.struct("cluster_time", "resume_token", "c.kind", "c.pos")
    # The latest change of each path (of array elements, the latest of each kind), combined
    # before the shuffle; only then is it held against the document's last reset, so no
    # history is joined.
    element_kind = F.when(F.col("c.path").rlike(r"\.[0-9]+$"), F.col("c.kind"))
    changes = (updates.select("document_key", "cluster_time", "resume_token",
                              F.explode(F.concat(F.coalesce(set_paths, F.array()), F.coalesce(remove_paths, F.array()))).alias("c"))
               .where(F.col("c.path").isNotNull())
               .groupBy("document_key", F.col("c.path").alias("path"), element_kind.alias("element_kind"))
               .agg(F.max(sequence).alias("seq"), F.max_by("c.value", sequence).alias("value"))
               .join(live.select("document_key", "reset_at"), "document_key")
               .where(F.struct("seq.cluster_time", "seq.resume_token") > F.col("reset_at"))
               .select("document_key", "path", "seq", "value")
               .checkpoint(eager=True))

    # A change is dead when a later change touches an ancestor of its path.
    parts = F.split(F.col("path"), r"\.")
    ancestors = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "."))
    later = changes.select("document_key", F.col("path").alias("ancestor"), F.col("seq").alias("later_seq"))
    dead = (changes.where(F.size(parts) > 1).select("document_key", "path", "seq", F.explode(ancestors).alias("ancestor"))
            .join(later, ["document_key", "ancestor"]).where(F.col("later_seq") > F.col("seq"))
            .select("document_key", "path", "seq").distinct())
    per_doc = (changes.join(dead, ["document_key", "path", "seq"], "left_anti").groupBy("document_key")
               .agg(F.collect_list(F.struct("seq.*", "path", "value")).alias("changes")))

    state = live.join(per_doc, "document_key", "left").join(last_update, "document_key", "left")
    last_token = F.when(F.col("last_update") > F.col("reset_at"), F.col("last_update.resume_token")).otherwise(
        F.col("reset_token"))
    return state.select("document_key", _fold_udf(F.col("base"), F.col("changes")).alias("document"),
                        last_token.alias("last_token"))
