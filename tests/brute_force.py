"""Plain-Python versions of the JSON jobs, row by row, to check the Spark plans against."""

from __future__ import annotations

import datetime as dt
import json
import re

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$")


def parse_ts(value):
    if not isinstance(value, str) or not TS_RE.match(value):
        return None
    text = value.replace("Z", "+00:00")
    m = re.match(r"^(.{19})(\.\d+)?(.*)$", text)
    frac = (m.group(2) or ".0")[1:7].ljust(6, "0")
    parsed = dt.datetime.fromisoformat(m.group(1) + "." + frac + m.group(3))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def as_int(v, bits=64):
    if isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1):
        return v
    return None


def as_float(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def as_str(v):
    return v if isinstance(v, str) else None


def decode(value: bytes | None):
    """The event object of a message value, or None when it is not one."""
    if value is None:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def fact_lines(values) -> list[tuple]:
    """Fact rows (without processed_at) of every inserted order among message values."""
    out = []
    for value in values:
        event = decode(value)
        if not event or event.get("operation") != "insert":
            continue
        data = event.get("data")
        if not isinstance(data, dict):
            continue
        items = data.get("items")
        if not isinstance(items, list):
            continue
        if any(x is not None and not isinstance(x, dict) for x in items):
            continue
        for item in items:
            item = item or {}
            q = as_int(item.get("quantity"), 32)
            p = as_float(item.get("price"))
            out.append((as_str(data.get("_id")), as_int(data.get("order_id")), as_int(data.get("user_id")),
                        as_float(data.get("amount")), as_str(data.get("status")), as_int(item.get("product_id")),
                        as_str(item.get("product_name")), q, p, None if q is None or p is None else q * p,
                        parse_ts(data.get("created_at")), parse_ts(data.get("updated_at"))))
    return out


def _plain_datetime(instant: dt.datetime) -> str:
    return str(instant.replace(tzinfo=None))


def normalize(node):
    """Object ids and dates as plain strings, at any depth."""
    if isinstance(node, dict):
        if set(node) == {"$oid"} and isinstance(node["$oid"], str):
            return node["$oid"]
        if set(node) == {"$date"}:
            d = node["$date"]
            if isinstance(d, str):
                return _plain_datetime(dt.datetime.fromisoformat(d.replace("Z", "+00:00")).astimezone(dt.timezone.utc))
            if isinstance(d, dict) and set(d) == {"$numberLong"}:
                ms = int(d["$numberLong"])
                return _plain_datetime(dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms))
        return {k: normalize(v) for k, v in node.items()}
    if isinstance(node, list):
        return [normalize(v) for v in node]
    return node


def strict_object(content: str | None):
    """The object of a file's content when it is exactly one strict JSON object."""
    if content is None:
        return None

    def no_constants(name):
        raise ValueError(name)

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(content, parse_constant=no_constants, object_pairs_hook=no_duplicates)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def document_key(key_text):
    if key_text is None:
        return None
    try:
        value = json.loads(key_text)
    except ValueError:
        return key_text
    if isinstance(value, dict) and set(value) == {"$oid"}:
        return value["$oid"]
    return value if isinstance(value, str) else key_text


def current_state(records) -> dict[str, tuple]:
    """Fold each document's changes in feed order; records are change_records rows."""
    ordered = sorted((r for r in records
                      if r["ns"] and r["ns"]["db"] == "etl_db" and r["ns"]["coll"] == "orders"
                      and r["operationType"] in ("insert", "replace", "update", "delete")),
                     key=lambda r: (r["cluster_time"], r["resume_token"]))
    docs: dict[str, tuple] = {}
    for r in ordered:
        key = document_key(r["documentKey"]["_id"] if r["documentKey"] else None)
        if key is None:
            continue
        op = r["operationType"]
        if op in ("insert", "replace"):
            docs[key] = (normalize(json.loads(r["fullDocument"] or "{}")), r["resume_token"])
        elif op == "delete":
            docs.pop(key, None)
        elif key in docs:
            doc, _ = docs[key]
            desc = r["updateDescription"]
            if desc is not None:
                for path, value in normalize(json.loads(desc["updatedFields"] or "{}")).items():
                    _apply(doc, path.split("."), value, remove=False)
                for path in desc["removedFields"] or []:
                    _apply(doc, path.split("."), None, remove=True)
            docs[key] = (doc, r["resume_token"])
    return docs


def _apply(doc, segs, value, remove):
    node = doc
    for s in segs[:-1]:
        if isinstance(node, dict) and s in node:
            node = node[s]
        elif isinstance(node, list) and s.isdigit() and int(s) < len(node):
            node = node[int(s)]
        else:
            return
    last = segs[-1]
    if isinstance(node, dict):
        if remove:
            node.pop(last, None)
        else:
            node[last] = value
    elif isinstance(node, list) and last.isdigit():
        i = int(last)
        if remove:
            if i < len(node):
                node[i] = None
        elif i < len(node):
            node[i] = value
        else:
            node.extend([None] * (i - len(node)))
            node.append(value)


def _items_rows(data: dict):
    """(item_index, item) pairs of an order's items; an element that is no object has no fields."""
    items = data.get("items")
    return [(i, item if isinstance(item, dict) else {}) for i, item in enumerate(items)] if isinstance(items, list) else []


def typed_line(data: dict, item: dict, created_at, updated_at) -> tuple:
    q = as_int(item.get("quantity"), 32)
    p = as_float(item.get("price"))
    return (as_str(data.get("_id")), as_int(data.get("order_id")), as_int(data.get("user_id")),
            as_float(data.get("amount")), as_str(data.get("status")), as_int(item.get("product_id")),
            as_str(item.get("product_name")), q, p, None if q is None or p is None else q * p,
            created_at, updated_at)


def fact_upsert(messages) -> list[tuple]:
    """Current fact rows: latest insert per document with its later updates and deletes applied."""
    first = {}
    for m in messages:
        key = bytes(m["value"]) if m["value"] is not None else None
        pos = (m["timestamp"], m["partition"], m["offset"])
        if key not in first or pos < first[key][0]:
            first[key] = (pos, m)
    events = []
    for _, m in first.values():
        e = decode(m["value"])
        if e is not None:
            ts = parse_ts(e.get("timestamp"))
            events.append((e, ts, m["partition"], m["offset"]))

    def order(ts, p, o):
        return (ts is not None, ts or dt.datetime.min, p, o)

    inserts = {}
    for e, ts, p, o in events:
        if e.get("operation") == "insert":
            data = e.get("data") if isinstance(e.get("data"), dict) else None
            doc_id = as_str(data.get("_id")) if data else None
            if doc_id not in inserts or order(ts, p, o) > inserts[doc_id][1]:
                inserts[doc_id] = (data, order(ts, p, o), ts)
    out = []
    for doc_id, (data, _, inserted_at) in inserts.items():
        if data is None:
            continue
        later = sorted(((e, ts, p, o) for e, ts, p, o in events
                        if e.get("operation") in ("update", "delete") and ts is not None and doc_id is not None
                        and e.get("document_key") == doc_id and (inserted_at is None or ts > inserted_at)),
                       key=lambda x: (x[1], x[2], x[3]))
        if any(e["operation"] == "delete" for e, *_ in later):
            continue
        status, updated_at = as_str(data.get("status")), parse_ts(data.get("updated_at"))
        quantities = {}
        for e, *_ in later:
            fields = e.get("updated_fields")
            if not isinstance(fields, dict):
                continue
            if "status" in fields:
                v = fields["status"]
                status = v if v is None or isinstance(v, str) else json.dumps(v)
            if "updated_at" in fields:
                updated_at = parse_ts(fields["updated_at"])
            for key, v in fields.items():
                m = re.match(r"^items\.([0-9]+)\.quantity$", key)
                if m and as_int(v, 32) is not None:
                    quantities[int(m.group(1))] = v
        for index, item in _items_rows(data):
            item = dict(item)
            if index in quantities:
                item["quantity"] = quantities[index]
            row = typed_line({**data, "status": status}, item, parse_ts(data.get("created_at")), updated_at)
            out.append((row[0], index) + row[1:])
    return out


def change_feed_lines(records) -> list[tuple]:
    """Fact rows (without processed_at) straight from insert change records of etl_db.orders."""
    out = []
    for r in records:
        ns = r["ns"]
        if not ns or ns["db"] != "etl_db" or ns["coll"] != "orders" or r["operationType"] != "insert":
            continue
        if r["fullDocument"] is None:
            continue
        data = normalize(json.loads(r["fullDocument"]))
        for _, item in _items_rows(data):
            out.append(typed_line(data, item, parse_ts(data.get("created_at")), parse_ts(data.get("updated_at"))))
    return out


def order_file_lines(files, now: dt.datetime) -> list[tuple]:
    """Fact rows (without processed_at) of every valid order file, absent stamps set to ``now``."""
    import hashlib

    out = []
    for f in files:
        data = strict_object(f["content"])
        if data is None:
            continue
        own_id = as_str(data.get("_id"))
        if own_id is None:
            digest = hashlib.sha256((f["file_path"] + "\u0000" + f["content"]).encode("utf-8")).hexdigest()
            data = {**data, "_id": digest[:24]}
        created = parse_ts(data["created_at"]) if "created_at" in data else now
        updated = parse_ts(data["updated_at"]) if "updated_at" in data else now
        for _, item in _items_rows(data):
            out.append(typed_line(data, item, created, updated))
    return out
