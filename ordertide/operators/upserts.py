"""Current fact rows: inserts merged with the later updates and deletes of each document.

Each event is cut into the facts that it states about a document: its inserted order,
its deletion, a new status, a new updated_at, a new quantity of one item.  Of each
kind only the latest counts, by (capture time, partition, offset), so everything is an
aggregation with map-side partials and no document's history is gathered or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.functions.timestamps import parse_utc_timestamp
from ordertide.operators.events import decode_events, value_digest

_QUANTITY_PATH = r"^items\.([0-9]+)\.quantity$"
_FACT = ["document", "kind", "item"]

UPSERT_COLUMNS = ["mongodb_id", "item_index", "order_id", "user_id", "amount", "status", "product_id",
                  "product_name", "quantity", "price", "line_total", "created_at", "updated_at"]


def stated_facts(messages: DataFrame) -> DataFrame:
    """One row per fact that an event states about a document, in one narrow stage.

    ``kind`` is order, delete, status, updated_at or quantity (of ``item``).  Changes
    without a readable capture time or a document key state nothing.
    """
    event = F.col("event")
    # Only integer quantities count, so the values are read with their JSON types.
    typed = F.from_json(F.col("value").cast("string"), "updated_fields map<string,variant>")["updated_fields"]

    def fact(kind: str, document, item=None, order=None, text=None, quantity=None):
        return F.struct(document.alias("document"), F.lit(kind).alias("kind"),
                        (F.lit(None).cast("int") if item is None else item).alias("item"),
                        (F.when(F.lit(False), event["data"]) if order is None else order).alias("order"),
                        (F.lit(None).cast("string") if text is None else text).alias("text"),
                        (F.lit(None).cast("int") if quantity is None else quantity).alias("quantity"))

    key, fields = event["document_key"], event["updated_fields"]
    texts = [F.when(F.map_contains_key(fields, name), fact(name, key, text=fields[name]))
             for name in ("status", "updated_at")]
    quantities = F.transform(
        F.filter(F.map_entries(typed), lambda e: e["key"].rlike(_QUANTITY_PATH) & (F.schema_of_variant(e["value"]) == "BIGINT")),
        lambda e: fact("quantity", key, item=F.regexp_extract(e["key"], _QUANTITY_PATH, 1).try_cast("int"),
                       quantity=F.try_variant_get(e["value"], "$", "int")))
    updates = F.concat(F.array(*texts), F.coalesce(quantities, F.array()))
    is_change = key.isNotNull() & F.col("cap_ts").isNotNull()
    facts = (F.when(event["operation"] == "insert", F.array(fact("order", event["data"]["_id"], order=event["data"])))
             .when(is_change & (event["operation"] == "delete"), F.array(fact("delete", key)))
             .when(is_change & (event["operation"] == "update"), updates))
    return (decode_events(messages).where("is_event")
            .withColumn("cap_ts", parse_utc_timestamp(event["timestamp"]))
            .select("cap_ts", value_digest(F.col("value")).alias("digest"),
                    F.struct("timestamp", "partition", "offset").alias("first"), F.explode(facts).alias("f"))
            .where("f IS NOT NULL AND (f.kind <> 'quantity' OR f.item IS NOT NULL AND f.quantity IS NOT NULL)")
            .select("f.document", "f.kind", "f.item", "cap_ts", "digest", "first",
                    F.struct("f.order", "f.text", "f.quantity").alias("stated")))


def once_per_value(facts: DataFrame) -> DataFrame:
    """Facts of republished messages once, at the position of the first copy."""
    return (facts.groupBy(*_FACT, "cap_ts", "digest")
            .agg(F.min("first").alias("first"), F.any_value("stated").alias("stated")))


def latest_facts(facts: DataFrame) -> DataFrame:
    """The facts that can still count: of each kind, those with the latest capture time.

    More facts can be added later and the result taken again: the outcome is the same
    as over all facts at once, in whatever order and parts they come.
    """
    facts = once_per_value(facts)
    latest = facts.groupBy(*_FACT).agg(F.max("cap_ts").alias("cap_ts"))
    same = [facts[c].eqNullSafe(latest[c]) for c in (*_FACT, "cap_ts")]
    return facts.join(latest, same, "left_semi")


def current_rows(facts: DataFrame) -> DataFrame:
    """One row per item of each document that is still there, from its stated facts."""
    best = (once_per_value(facts).groupBy(*_FACT)
            .agg(F.max_by(F.struct("cap_ts", "stated"), F.struct("cap_ts", "first.partition", "first.offset")).alias("b"))
            .select(*_FACT, "b.cap_ts", "b.stated.*")
            # One row per document and kind, read by two branches: written once.
            .checkpoint(eager=True))

    def of_kind(kind: str):
        return F.any_value(F.when(F.col("kind") == kind, F.struct("cap_ts", "order", "text")), F.lit(True)).alias(f"last_{kind}")

    def applies(cap_ts):
        return cap_ts.isNotNull() & (F.col("inserted_at").isNull() | (cap_ts > F.col("inserted_at")))

    documents = (best.where("kind <> 'quantity'").groupBy(F.col("document").alias("mongodb_id"))
                 .agg(*[of_kind(kind) for kind in ("order", "delete", "status", "updated_at")])
                 .withColumn("inserted_at", F.col("last_order.cap_ts"))
                 .where(F.col("last_order").isNotNull() & ~applies(F.col("last_delete.cap_ts"))))
    quantities = best.where("kind = 'quantity'").select(
        F.col("document").alias("mongodb_id"), F.col("item").alias("item_index"),
        F.col("cap_ts").alias("quantity_at"), F.col("quantity").alias("new_quantity"))
    order = F.col("last_order.order")
    rows = (documents.select("*", F.posexplode(order["items"]).alias("item_index", "line"))
            .join(quantities, ["mongodb_id", "item_index"], "left"))
    quantity = F.when(applies(F.col("quantity_at")), F.col("new_quantity")).otherwise(F.col("line.quantity"))
    return rows.select(
        "mongodb_id", "item_index", order["order_id"].alias("order_id"), order["user_id"].alias("user_id"),
        order["amount"].alias("amount"),
        F.when(applies(F.col("last_status.cap_ts")), F.col("last_status.text")).otherwise(order["status"]).alias("status"),
        F.col("line.product_id").alias("product_id"), F.col("line.product_name").alias("product_name"),
        quantity.alias("quantity"), F.col("line.price").alias("price"), (quantity * F.col("line.price")).alias("line_total"),
        parse_utc_timestamp(order["created_at"]).alias("created_at"),
        parse_utc_timestamp(F.when(applies(F.col("last_updated_at.cap_ts")), F.col("last_updated_at.text"))
                            .otherwise(order["updated_at"])).alias("updated_at"))


def fact_upsert_changes(messages: DataFrame) -> DataFrame:
    """One row per remaining item of each document after its updates and deletes.

    An insert without a readable capture time counts as earlier than any other event.
    """
    return current_rows(stated_facts(messages))
