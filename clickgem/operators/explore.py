"""Exploration of the raw event collection: counts, field types, time range, distributions.

All jobs read the restored raw table (``event_id, time_stamp, collection, doc``) and
parse each document once. Aggregations are hash aggregates with map-side partial
combining, so the hot event type (a quarter of all rows) costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.functions.calendar import datable
from clickgem.functions.options import sql_labelled_items
from clickgem.functions.values import fresh, ident, sql_field, sql_json_text, sql_type_name, with_parsed
from clickgem.sources.raw_events import RESTORED_EVENTS_SQL, classify_docs, event_id_column, kept_rank


def _project(raw: DataFrame, columns: Callable[[str, str], list[Column]]) -> DataFrame:
    """Apply a per-document projection to a stored raw table (event_id, ..., doc)."""
    return with_parsed(raw.select("event_id", "doc")).select("event_id", *columns("_v", "doc"))


def count_documents(raw: DataFrame) -> DataFrame:
    """One row ``n``: the number of raw documents."""
    return raw.agg(F.count(F.lit(1)).alias("n"))


def sample_document(raw: DataFrame) -> DataFrame:
    """One example document: the one with the lowest event id, so reruns agree."""
    return raw.select("event_id", "doc").orderBy("event_id").limit(1)


def sample_document_of(docs: DataFrame) -> DataFrame:
    """The restored document with the lowest event id, straight from the dump.

    Among readable lines, the lowest (event id, digest) is exactly the document the
    restore keeps for the lowest id; ``orderBy().limit(1)`` plans a top-1 per task.
    """
    parsed = classify_docs(docs).filter(F.col("reject_reason").isNull())
    keyed = parsed.select(event_id_column("v").alias("event_id"), kept_rank(F.col("doc")).alias("_rank"), "doc")
    return keyed.orderBy("event_id", "_rank").limit(1).select("event_id", "doc")


def field_entries(v: str, doc: str) -> list[Column]:
    """Per document: its top-level keys with the JSON type name of each value."""
    e = fresh("e")
    entries = f"map_entries(try_variant_get({ident(v)}, '$', 'map<string,variant>'))"
    return [F.expr(f"transform({entries}, {e} -> named_struct('field', {e}.key, 'type', "
                   f"{sql_type_name(e + '.value')}))").alias("entries")]


def field_profile_of(entries: DataFrame) -> DataFrame:
    """Per key: the type names seen, and present non-null / null counts (only type names
    are collected, never values, so the per-key state stays a handful of strings)."""
    typed = entries.select(F.inline("entries"))
    return (
        typed.groupBy("field")
        .agg(
            F.array_sort(F.collect_set("type")).alias("types"),
            F.count_if(F.col("type") != "null").cast("bigint").alias("not_null_count"),
            F.count_if(F.col("type") == "null").cast("bigint").alias("null_count"),
        )
        .orderBy("field")
    )


def field_profile(raw: DataFrame) -> DataFrame:
    """Per top-level key: the JSON type names seen, and present non-null / null counts."""
    return field_profile_of(_project(raw, field_entries))


def time_stamp_seconds(v: str, doc: str) -> list[Column]:
    """Per document: ``time_stamp`` as seconds when it is a JSON number."""
    ts = sql_field(ident(v), "time_stamp")
    return [F.expr(f"CASE WHEN {sql_type_name(ts)} IN ('int', 'double') "
                   f"THEN try_variant_get({ts}, '$', 'double') END").alias("t")]


def time_range_of(stamps: DataFrame) -> DataFrame:
    t = datable(F.col("t"))
    return stamps.agg(F.timestamp_seconds(F.min(t)).alias("min_time"),
                      F.timestamp_seconds(F.max(t)).alias("max_time"))


def time_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest numeric ``time_stamp`` as UTC timestamps."""
    return time_range_of(_project(raw, time_stamp_seconds))


def event_distribution(raw: DataFrame) -> DataFrame:
    """Documents per event type, largest first; non-string collections form a null group."""
    return (
        raw.groupBy("collection").agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc_nulls_last("collection"))
    )


def option_shape(v: str, doc: str) -> list[Column]:
    """Per document: the JSON type name of ``option``, ``missing`` when absent."""
    return [F.expr(f"coalesce({sql_type_name(sql_field(ident(v), 'option'))}, 'missing')").alias("shape")]


def option_shape_distribution_of(shapes: DataFrame) -> DataFrame:
    return (shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("doc_count"))
            .orderBy(F.desc("doc_count"), "shape"))


def option_shape_distribution(raw: DataFrame) -> DataFrame:
    """Documents per JSON shape of ``option``; ``missing`` when the key is absent."""
    return option_shape_distribution_of(_project(raw, option_shape))


def option_labels(v: str, doc: str) -> list[Column]:
    """Per document: the labels of the items the raw exploration counts (NULL for items
    without a label, with a null label, or that are not objects)."""
    items = sql_labelled_items(sql_field(ident(v), "option"))
    it = fresh("it")
    lab = sql_field(it, "option_label")
    label = f"CASE WHEN is_variant_null({lab}) THEN CAST(NULL AS string) ELSE {sql_json_text(lab)} END"
    return [F.expr(f"transform({items}, {it} -> {label})").alias("labels")]


def option_label_distribution_of(labels: DataFrame) -> DataFrame:
    return (
        labels.select(F.explode("labels").alias("option_label"))
        .groupBy("option_label").agg(F.count(F.lit(1)).alias("label_count"))
        .orderBy(F.desc("label_count"), F.asc_nulls_last("option_label"))
    )


def option_label_distribution(raw: DataFrame) -> DataFrame:
    """Option labels over documents whose option carries labelled entries.

    Every item of a kept array counts once; items without a label (or with a null
    label, or that are not objects) form the null group. Labels made from object keys
    are not counted.
    """
    return option_label_distribution_of(_project(raw, option_labels))


# DuckDB reference statements over the event_docs table.
JSON_TYPE_NAME_SQL = """CASE json_type({v})
    WHEN 'OBJECT' THEN CASE WHEN json_type({v}, '$."$oid"') IS NOT NULL THEN 'objectId' ELSE 'object' END
    WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'int' WHEN 'BIGINT' THEN 'int'
    WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'bool' WHEN 'NULL' THEN 'null' END"""

COUNT_DOCUMENTS_SQL = f"""WITH {RESTORED_EVENTS_SQL}
SELECT count(*) AS n FROM raw_events"""

EVENT_DISTRIBUTION_SQL = f"""WITH {RESTORED_EVENTS_SQL}
SELECT collection, count(*) AS event_count FROM raw_events GROUP BY collection ORDER BY event_count DESC"""

TIME_RANGE_SQL = f"""WITH {RESTORED_EVENTS_SQL},
numeric AS (
    SELECT CAST(json_extract(doc, '$.time_stamp') AS DOUBLE) AS t FROM raw_events
    WHERE json_type(doc, '$.time_stamp') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
)
SELECT CAST(to_timestamp(min(t)) AS TIMESTAMP) AS min_time, CAST(to_timestamp(max(t)) AS TIMESTAMP) AS max_time
FROM numeric"""

OPTION_SHAPE_DISTRIBUTION_SQL = f"""WITH {RESTORED_EVENTS_SQL},
shapes AS (
    SELECT coalesce({JSON_TYPE_NAME_SQL.format(v="json_extract(doc, '$.option')")}, 'missing') AS shape
    FROM raw_events
)
SELECT shape, count(*) AS doc_count FROM shapes GROUP BY shape ORDER BY doc_count DESC"""

FIELD_PROFILE_SQL = f"""WITH {RESTORED_EVENTS_SQL},
entries AS (SELECT doc, unnest(json_keys(doc)) AS field FROM raw_events),
typed AS (
    SELECT field, {JSON_TYPE_NAME_SQL.format(v="json_extract(doc, '$.\"' || field || '\"')")} AS type FROM entries
)
SELECT field, list_sort(list_distinct(list(type))) AS types,
       CAST(count(*) FILTER (WHERE type <> 'null') AS BIGINT) AS not_null_count,
       CAST(count(*) FILTER (WHERE type = 'null') AS BIGINT) AS null_count
FROM typed GROUP BY field ORDER BY field"""

SAMPLE_DOCUMENT_SQL = f"""WITH {RESTORED_EVENTS_SQL}
SELECT event_id, doc FROM raw_events ORDER BY event_id LIMIT 1"""
