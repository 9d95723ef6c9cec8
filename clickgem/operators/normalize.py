"""Normalisation of raw event documents into the fixed 32-field summary record.

Each document is parsed once into a VARIANT; every output column is a JVM
expression over it (built as SQL text, parsed once), so the job is a single narrow
``select`` with no Python in the hot path and no shuffle.

Projection builders take the *names* of the variant column and of the JSON text
column, so they can run over a stored raw table or inside the restore's parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.functions.options import sql_item_texts, sql_options
from clickgem.functions.values import (
    fresh, ident, sql_field, sql_fields, sql_is_object, sql_kind, sql_object_id, sql_text, with_parsed,
)
from clickgem.schemas import CART_LINE_FIELDS, SUMMARY_TEXT_FIELDS

# Keys that are not rendered as plain top-level scalars.
STRUCTURED_KEYS = ("_id", "option", "cart_products")
CART_DDL = ("array<struct<product_id:string,amount:string,currency:string,price:string,"
            "option:array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>>>")


def _with_variant(raw: DataFrame) -> DataFrame:
    return with_parsed(raw, "doc", "_v")


def sql_option_entries(v: str, doc: str) -> str:
    """Normalised entries of the document's top-level ``option``."""
    return sql_options(sql_field(v, "option"), f"get_json_object({doc}, '$.option')")


def _sql_cart_line(line: str, line_text: str) -> str:
    fields = ", ".join(f"'{n}', {sql_text(sql_field(line, n))}" for n in CART_LINE_FIELDS)
    opt = sql_options(sql_field(line, "option"), f"get_json_object({line_text}, '$.option')")
    return f"named_struct({fields}, 'option', {opt})"


def sql_cart_lines(v: str, doc: str) -> str:
    """The document's cart as an array of text lines, each with normalised options.

    Absent or null -> []; an object -> a one-line cart; an array -> one line per
    object element, in order. Non-object elements carry no line. The cart's JSON
    text is only read for line options whose key order is needed.
    """
    cart = sql_field(v, "cart_products")
    cart_text = f"get_json_object({doc}, '$.cart_products')"
    ln, line_text, x, y = fresh("ln"), fresh("t"), fresh("x"), fresh("y")
    items = f"try_variant_get({cart}, '$', 'array<variant>')"
    texts = sql_item_texts(f"exists({items}, {y} -> {sql_kind(sql_field(y, 'option'))} IN ('OBJECT', 'ARRAY'))", cart_text)
    lines = (f"zip_with({items}, {texts}, ({ln}, {line_text}) -> "
             f"CASE WHEN {sql_is_object(ln)} THEN {_sql_cart_line(ln, line_text)} END)")
    k = sql_kind(cart)
    return (
        f"CAST(CASE WHEN {k} = 'OBJECT' THEN array({_sql_cart_line(cart, cart_text)}) "
        f"WHEN {k} = 'ARRAY' THEN filter({lines}, {x} -> {x} IS NOT NULL) "
        f"ELSE CAST(array() AS {CART_DDL}) END AS {CART_DDL})"
    )


def summary_columns(v: str, doc: str) -> list[Column]:
    """The 32 summary columns over variant column ``v`` and text column ``doc``."""
    vq, dq = ident(v), ident(doc)
    fields = sql_fields(vq, SUMMARY_TEXT_FIELDS[1:])
    cols = [F.expr(sql_object_id(sql_field(vq, "_id"))).alias("_id")]
    cols += [F.expr(sql_text(x)).alias(n) for n, x in fields.items()]
    cols.append(F.expr(sql_option_entries(vq, dq)).alias("option"))
    cols.append(F.expr(sql_cart_lines(vq, dq)).alias("cart_products"))
    return cols


def option_entries(v: str, doc: str) -> list[Column]:
    return [F.expr(sql_option_entries(ident(v), ident(doc))).alias("option")]


def cart_lines(v: str, doc: str) -> list[Column]:
    return [F.expr(sql_cart_lines(ident(v), ident(doc))).alias("cart_products")]


def rendered_values(v: str, doc: str) -> list[Column]:
    """Per document: its top-level keys (except _id, option, cart_products) with their
    values rendered as export text."""
    e = fresh("e")
    skip = ", ".join(f"'{k}'" for k in STRUCTURED_KEYS)
    entries = f"map_entries(try_variant_get({ident(v)}, '$', 'map<string,variant>'))"
    kept = f"filter({entries}, {e} -> NOT {e}.key IN ({skip}))"
    e2 = fresh("e")
    return [F.expr(f"transform({kept}, {e2} -> named_struct('field', {e2}.key, 'value', "
                   f"{sql_text(e2 + '.value')}))").alias("values")]


def normalize_events(raw: DataFrame) -> DataFrame:
    """Raw documents (``doc`` column) to summary records, one row per document."""
    return _with_variant(raw).select(*summary_columns("_v", "doc"))


def stringify_values_of(rendered: DataFrame) -> DataFrame:
    return rendered.select("event_id", F.inline("values"))


def stringify_values(raw: DataFrame) -> DataFrame:
    """One row per document and present top-level key (except _id, option, cart_products),
    with the value rendered as export text."""
    return stringify_values_of(_with_variant(raw).select("event_id", *rendered_values("_v", "doc")))


def normalize_options(raw: DataFrame) -> DataFrame:
    """``event_id`` and the normalised option entries of every document."""
    return _with_variant(raw).select("event_id", *option_entries("_v", "doc"))


def normalize_cart(raw: DataFrame) -> DataFrame:
    """``event_id`` and the normalised cart lines of every document."""
    return _with_variant(raw).select("event_id", *cart_lines("_v", "doc"))
