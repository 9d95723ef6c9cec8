"""A plain-Python model of the export's value rules, used as a brute-force check.

It follows the written rules directly with ``json`` and ``str`` semantics, one
document at a time, so the Spark jobs can be compared with it row by row.
"""

from __future__ import annotations

import json

SUMMARY_TEXT_FIELDS = (
    "_id", "store_id", "referrer_url", "user_id_db", "resolution", "ip", "user_agent",
    "device_id", "time_stamp", "local_time", "current_url", "api_version", "collection",
    "email_address", "show_recommendation", "product_id", "collect_id", "cat_id",
    "recommendation", "utm_medium", "utm_source", "viewing_product_id",
    "recommendation_product_id", "key_search", "recommendation_clicked_position",
    "currency", "is_paypal", "price", "order_id", "recommendation_product_position",
)
ABSENT = object()


def text(v):
    if v is ABSENT:
        return None
    if v is None:
        return ""
    if isinstance(v, bool):
        return "True" if v else "False"
    if isinstance(v, (int, float, str)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)


def text0(v):
    t = text(v)
    return "" if t is None else t


ENTRY_KEYS = ("option_label", "option_id", "value_label", "value_id")


def entries(item):
    """The entries that one item of an option array stands for."""
    match item:
        case {"option_label": _}:
            return [tuple(text0(item.get(k, ABSENT)) for k in ENTRY_KEYS)]
        case dict():
            return by_key(item)
        case _:
            return [(text0(item), "", "", "")]


def by_key(obj):
    """An entry for each key, labelled by the key."""
    return [(key, "", text0(value), "") for key, value in obj.items()]


def options(v):
    return by_key(v) if isinstance(v, dict) else sum(map(entries, v), []) if isinstance(v, list) else []


def cart(v):
    if v is ABSENT or v is None:
        return []
    lines = [v] if isinstance(v, dict) else v if isinstance(v, list) else []
    out = []
    for line in lines:
        if not isinstance(line, dict):
            continue
        out.append(tuple(text(line.get(n, ABSENT)) for n in ("product_id", "amount", "currency", "price"))
                   + (options(line.get("option", ABSENT)),))
    return out


def event_id(o):
    i = o["_id"]
    if isinstance(i, dict) and "$oid" in i:
        return str(i["$oid"])
    return text(i)


def summary(doc: str):
    o = json.loads(doc)
    row = {"_id": event_id(o)}
    for n in SUMMARY_TEXT_FIELDS[1:]:
        row[n] = text(o.get(n, ABSENT))
    row["option"] = options(o.get("option", ABSENT))
    row["cart_products"] = cart(o.get("cart_products", ABSENT))
    return row


def readable(doc):
    try:
        o = json.loads(doc)
    except Exception:
        return False
    return isinstance(o, dict) and "_id" in o
