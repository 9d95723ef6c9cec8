"""Normalisation of the union-shaped ``option`` field into labelled entries.

Each entry is ``(option_label, option_id, value_label, value_id)``, all text, with
missing parts written as ``''``:

* null, false, 0, '', [], {} and any other scalar give no entries;
* an object gives one entry per key in source order: label = key, value_label = value;
* an array gives, per item in order: for an object with an ``option_label`` key its
  four fields (other keys dropped); for another object one entry per key as above;
  for anything else one entry whose label is the item as text.

Values are rendered with :func:`clickgem.functions.values.sql_text`. The variant sorts
object keys, so key order is read from the JSON text, and only in the branches that
need it. Builders take and return Spark SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import types as T

from clickgem.functions.values import fresh, sql_field, sql_is_object, sql_kind, sql_text0

OPTION_FIELDS = ("option_label", "option_id", "value_label", "value_id")
OPTION_TYPE = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in OPTION_FIELDS]))
OPTION_DDL = "array<struct<option_label:string,option_id:string,value_label:string,value_id:string>>"
EMPTY = "''"


def _entry(label: str, option_id: str, value_label: str, value_id: str) -> str:
    return (f"named_struct('option_label', {label}, 'option_id', {option_id}, "
            f"'value_label', {value_label}, 'value_id', {value_id})")


def _key_entries(obj: str, obj_text: str) -> str:
    """One entry per key of an object, in the key order of its JSON text."""
    k = fresh("k")
    values = f"try_variant_get({obj}, '$', 'map<string,variant>')"
    return (f"transform(json_object_keys({obj_text}), {k} -> "
            f"{_entry(k, EMPTY, sql_text0(f'try_element_at({values}, {k})'), EMPTY)})")


def _has_label(item: str) -> str:
    return f"({sql_field(item, 'option_label')} IS NOT NULL)"


def sql_item_texts(needed: str, text: str) -> str:
    """The JSON texts of the items of an array's ``text``, or none if they are not ``needed``."""
    return f"CASE WHEN {needed} THEN coalesce(from_json({text}, 'array<string>'), CAST(array() AS array<string>)) ELSE CAST(array() AS array<string>) END"


def sql_options(v: str, text: str) -> str:
    """Entries of one option value.

    ``v`` is the option as a variant (SQL NULL when absent) and ``text`` the same
    value's JSON text; the text is only evaluated for objects and for array items
    that are objects without a label.
    """
    item, item_text, x = fresh("it"), fresh("t"), fresh("x")
    labelled = _entry(*(sql_text0(sql_field(item, n)) for n in OPTION_FIELDS))
    per_item = (
        f"CASE WHEN {sql_is_object(item)} AND {_has_label(item)} THEN array({labelled}) "
        f"WHEN {sql_is_object(item)} THEN {_key_entries(item, item_text)} "
        f"ELSE array({_entry(sql_text0(item), EMPTY, EMPTY, EMPTY)}) END")
    k = sql_kind(v)
    items = f"try_variant_get({v}, '$', 'array<variant>')"
    # The array's text is read once, and only if an item's key order is needed.
    texts = sql_item_texts(f"exists({items}, {x} -> {sql_is_object(x)} AND NOT {_has_label(x)})", text)
    return (
        f"CAST(CASE WHEN {k} = 'OBJECT' THEN {_key_entries(v, text)} "
        f"WHEN {k} = 'ARRAY' THEN flatten(zip_with({items}, {texts}, ({item}, {item_text}) -> {per_item})) "
        f"ELSE CAST(array() AS {OPTION_DDL}) END AS {OPTION_DDL})"
    )


def sql_labelled_items(v: str) -> str:
    """Items the raw label exploration counts: an object with ``option_label`` counts as
    one item; an array counts all its items when at least one is such an object."""
    k = sql_kind(v)
    it = fresh("it")
    return (
        f"CASE WHEN {k} = 'OBJECT' AND {_has_label(v)} THEN array({v}) "
        f"WHEN {k} = 'ARRAY' AND exists(try_variant_get({v}, '$', 'array<variant>'), "
        f"{it} -> {sql_is_object(it)} AND {_has_label(it)}) THEN try_variant_get({v}, '$', 'array<variant>') END"
    )
