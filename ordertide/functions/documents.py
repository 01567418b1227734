"""Order documents and change events from JSON text, each field in its column's type.

A field of another JSON type than its column reads as null and the rest is kept:
the number 7 is no text, the text "5.5" no number, 2.0 no integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.schemas import ENVELOPE_DDL, ORDER_DDL

CORRUPT = "_corrupt_record"
_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _integer(value: Column, kind: str) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", kind))


def _number(value: Column) -> Column:
    return F.when(F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))


def _item(item: Column) -> Column:
    """The columns of one element of ``items``; all null if it is no object."""
    def field(name: str) -> Column:
        return F.try_variant_get(item, f"$.{name}", "variant")

    return F.struct(_integer(field("product_id"), "bigint").alias("product_id"),
                    _text(field("product_name")).alias("product_name"),
                    _integer(field("quantity"), "int").alias("quantity"),
                    _number(field("price")).alias("price"))


def _order(order: Column) -> Column:
    return F.when(order.isNotNull(), F.struct(
        _text(order["_id"]).alias("_id"), order["order_id"].alias("order_id"), order["user_id"].alias("user_id"),
        order["amount"].alias("amount"), _text(order["status"]).alias("status"),
        F.transform(order["items"], _item).alias("items"),
        _text(order["created_at"]).alias("created_at"), _text(order["updated_at"]).alias("updated_at")))


def _event(event: Column) -> Column:
    texts = ("operation", "timestamp", "database", "collection", "document_key")
    return F.struct(*[_text(event[name]).alias(name) for name in texts], _order(event["data"]).alias("data"),
                    event["updated_fields"].alias("updated_fields"), event["removed_fields"].alias("removed_fields"))


def _parse_once(text: Column, ddl: str, typed) -> Column:
    """``typed`` over the parsed text, as an element of an array so that the parse isn't repeated per field."""
    return F.transform(F.array(F.from_json(text, f"{ddl}, {CORRUPT} STRING", _OPTIONS)), typed)


def parse_order(text: Column) -> Column:
    """An order document's fields from its JSON text."""
    return _parse_once(text, ORDER_DDL, _order)[0]


def parse_event(text: Column) -> Column:
    """A change event's fields from its JSON text."""
    return _parse_once(text, ENVELOPE_DDL, _event)[0]
