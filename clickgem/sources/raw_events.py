"""The raw event dump: one JSON document per line, restored into a raw event table.

A line that is empty, not valid JSON, not a JSON object, or lacks ``_id`` is
quarantined with its text. The remaining documents are keyed by their event id
(the ``$oid`` of ``_id``, or ``_id`` as text); verbatim repeats and other documents
sharing an id keep one row per id.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickgem.functions.values import ident, sql_field, sql_kind, sql_object_id, with_parsed


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a JSONL dump as raw text, one ``doc`` per line."""
    return spark.read.text(path).withColumnRenamed("value", "doc")


def _reject_reason(v: str, doc: str) -> Column:
    return F.expr(
        f"CASE WHEN trim(coalesce({doc}, '')) = '' THEN 'empty' "
        f"WHEN {v} IS NULL THEN 'invalid_json' "
        f"WHEN {sql_kind(v)} <> 'OBJECT' THEN 'not_an_object' "
        f"WHEN {sql_field(v, '_id')} IS NULL THEN 'missing_id' END")


def event_id_column(v: str) -> Column:
    """Event id of a parsed document: the ``$oid`` of ``_id``, else ``_id`` as text."""
    return F.expr(sql_object_id(sql_field(ident(v), "_id")))


def classify_docs(docs: DataFrame) -> DataFrame:
    """Parse each doc once and add ``v`` (variant) and ``reject_reason`` (NULL when readable)."""
    parsed = with_parsed(docs.select("doc"), "doc", "v")
    return parsed.withColumn("reject_reason", _reject_reason("v", "doc"))


def keyed_events(parsed: DataFrame) -> DataFrame:
    """Readable documents with their event id, integer time stamp and string collection."""
    return parsed.filter(F.col("reject_reason").isNull()).select(
        event_id_column("v").alias("event_id"),
        time_stamp_column("v").alias("time_stamp"),
        collection_column("v").alias("collection"),
        F.col("doc"),
    )


def kept_rank(doc: Column) -> Column:
    """Among documents sharing an event id, the one with the smallest MD5 digest is kept."""
    return F.unhex(F.md5(doc))


@dataclass
class Restored:
    """The raw event table and the quarantined lines of one restore."""

    events: DataFrame
    quarantine: DataFrame


def restore_raw_events(docs: DataFrame) -> Restored:
    """One row per distinct event id; unreadable lines go to quarantine.

    Verbatim repeats collapse; documents that share an id but differ keep the one
    with the smallest digest, so reruns agree. The dedupe is one shuffle on
    ``event_id``; ids are near-unique, so no key is hot.
    """
    parsed = classify_docs(docs)
    keyed = keyed_events(parsed).withColumn("_rank", kept_rank(F.col("doc")))
    events = _one_per_id(keyed, ["time_stamp", "collection", "doc"])
    quarantine = parsed.filter(F.col("reject_reason").isNotNull()).select("doc", "reject_reason")
    return Restored(events=events, quarantine=quarantine)


def restore_projected(docs: DataFrame, project: Callable[[str, str], list[Column]]) -> DataFrame:
    """Restored events reduced to ``event_id`` and the columns ``project("v", "doc")`` returns.

    ``project`` receives the names of the parsed variant column and of the text column.

    The projections are computed from each parsed document before the dedupe
    shuffle, so only the event id, a 16-byte digest and the projected values move
    through it, never whole documents. The kept document per id follows the same
    rule as :func:`restore_raw_events`, so the result equals projecting the
    restored table.
    """
    parsed = classify_docs(docs).filter(F.col("reject_reason").isNull())
    rows = parsed.select(event_id_column("v").alias("event_id"), kept_rank(F.col("doc")).alias("_rank"),
                         *project("v", "doc"))
    names = [c for c in rows.columns if c not in ("event_id", "_rank")]
    if not names:
        return rows.select("event_id").distinct()
    return _one_per_id(rows, names)


def _one_per_id(rows: DataFrame, names: list[str]) -> DataFrame:
    """``event_id`` and the columns ``names`` of the row with the smallest ``_rank`` of each id.

    The rows are dealt out by id first. Otherwise every task would also sort its whole
    part of the dump before the shuffle, to find the few repeats in it.
    """
    kept = F.min_by(F.struct(*names), F.col("_rank")).alias("_p")
    return (rows.repartition("event_id").groupBy("event_id").agg(kept)
            .select("event_id", *[F.col(f"_p.{n}").alias(n) for n in names]))


def time_stamp_column(v: str) -> Column:
    """``time_stamp`` when it is a JSON integer, else NULL."""
    ts = sql_field(ident(v), "time_stamp")
    return F.expr(f"CASE WHEN {sql_kind(ts)} = 'BIGINT' THEN variant_get({ts}, '$', 'bigint') END")


def collection_column(v: str) -> Column:
    """``collection`` when it is a JSON string, else NULL."""
    coll = sql_field(ident(v), "collection")
    return F.expr(f"CASE WHEN {sql_kind(coll)} = 'STRING' THEN variant_get({coll}, '$', 'string') END")


def restore_counts(docs: DataFrame) -> DataFrame:
    """One row: input lines, restored rows, quarantined lines and dropped repeats.

    ``restored + quarantined + repeats = input`` holds by construction.
    """
    parsed = classify_docs(docs)
    readable = F.col("reject_reason").isNull()
    event_id = F.when(readable, event_id_column("v"))
    return parsed.select(readable.alias("readable"), event_id.alias("event_id")).agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_distinct("event_id").alias("restored"),
        F.count_if(~F.col("readable")).alias("quarantined"),
        (F.count_if("readable") - F.count_distinct("event_id")).alias("repeats"),
    )


# DuckDB statement of the restore, as a reusable CTE named raw_events over event_docs.
RESTORED_EVENTS_SQL = """
readable AS (
    SELECT doc,
           coalesce(json_extract_string(doc, '$._id."$oid"'), json_extract_string(doc, '$._id')) AS event_id
    FROM event_docs
    WHERE json_valid(doc) AND json_type(doc) = 'OBJECT' AND json_type(doc, '$._id') IS NOT NULL
),
kept AS (SELECT event_id, arg_min(doc, md5(doc)) AS doc FROM readable GROUP BY event_id),
raw_events AS (
    SELECT event_id,
           CASE WHEN json_type(doc, '$.time_stamp') IN ('UBIGINT', 'BIGINT')
                THEN CAST(json_extract(doc, '$.time_stamp') AS BIGINT) END AS time_stamp,
           CASE WHEN json_type(doc, '$.collection') = 'VARCHAR'
                THEN json_extract_string(doc, '$.collection') END AS collection,
           doc
    FROM kept
)"""

RESTORE_RAW_EVENTS_SQL = f"""WITH {RESTORED_EVENTS_SQL}
SELECT event_id, time_stamp, collection, doc FROM raw_events"""
