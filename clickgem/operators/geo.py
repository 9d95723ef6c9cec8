"""IP geolocation: distinct event addresses matched to an IPv4 range database.

The range lookup is an equi-join on a /16 bucket with a ``between`` residual. Each
range is exploded over the /16 blocks it touches, so a bare range predicate never
plans a nested-loop join; the address side is distinct addresses (millions, not
events), and the exploded range side grows with the number of ranges, not with
the events. Ranges do not overlap, so at most one range matches an address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.functions.ipv4 import ipv4_number
from clickgem.functions.values import ident, sql_field, sql_json_text, with_parsed
from clickgem.sources.raw_events import RESTORED_EVENTS_SQL
from clickgem.sources.tables import broadcast_if_small
from clickgem.streaming.landing import LOADED_LINES_SQL

LOCATION_ATTRS = ("country_code", "country_name", "region", "city")
BUCKET_BITS = 16


def ip_text(v: str, doc: str) -> list[Column]:
    """Per document: its ``ip`` as exact text; NULL when absent or null; other JSON as text."""
    ip = sql_field(ident(v), "ip")
    return [F.expr(f"CASE WHEN is_variant_null({ip}) THEN CAST(NULL AS string) ELSE {sql_json_text(ip)} END").alias("ip")]


def unique_ips_of(ips: DataFrame) -> DataFrame:
    """Distinct ``ip`` values (hash aggregation with map-side partial distinct)."""
    return ips.select("ip").distinct()


def unique_ips(raw: DataFrame) -> DataFrame:
    """Distinct raw ``ip`` values as exact text; documents lacking a non-null ip give one NULL row."""
    parsed = with_parsed(raw.select("doc"))
    return unique_ips_of(parsed.select(*ip_text("_v", "doc")))


def valid_ips(ips: DataFrame) -> DataFrame:
    """Addresses worth looking up: not NULL, not '' and not '-'."""
    return ips.filter(F.col("ip").isNotNull() & ~F.col("ip").isin("", "-"))


def range_buckets(ranges: DataFrame) -> DataFrame:
    """Each range once per /16 block it covers, keyed by ``bucket``."""
    return ranges.select(
        F.explode(F.sequence(F.shiftright("ip_from", BUCKET_BITS), F.shiftright("ip_to", BUCKET_BITS))).alias("bucket"),
        "ip_from", "ip_to", *LOCATION_ATTRS)


def geolocate_ips(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach country, region and city to each address.

    A readable address in no range gets '-' in all four; an unreadable one (IPv6,
    padded, out-of-range octet) gets NULL in all four. One row per input row.
    """
    addr = ips.select("ip", ipv4_number(F.col("ip")).alias("n")).withColumn(
        "bucket", F.shiftright("n", BUCKET_BITS))
    r = broadcast_if_small(range_buckets(ranges)).alias("r")
    joined = addr.alias("a").join(
        r,
        (F.col("a.bucket") == F.col("r.bucket"))
        & F.col("a.n").between(F.col("r.ip_from"), F.col("r.ip_to")),
        "left")
    readable = F.col("a.n").isNotNull()
    return joined.select(
        F.col("a.ip").alias("ip"),
        *[F.when(readable, F.coalesce(F.col(f"r.{c}"), F.lit("-"))).alias(c) for c in LOCATION_ATTRS])


def geolocate_unique_ips(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """The ``ip_locations`` table: accepted addresses with their location.

    NULL, '', '-' and anything that is not an exact dotted quad are rejected.
    """
    accepted = valid_ips(ips).filter(ipv4_number(F.col("ip")).isNotNull())
    return geolocate_ips(accepted, ranges)


def geolocation_counts(ips: DataFrame) -> DataFrame:
    """One row: addresses accepted for lookup and addresses rejected."""
    ok = F.col("ip").isNotNull() & ~F.col("ip").isin("", "-") & ipv4_number(F.col("ip")).isNotNull()
    return ips.agg(
        F.count_if(ok).cast("bigint").alias("processed"),
        F.count_if(~F.coalesce(ok, F.lit(False))).cast("bigint").alias("rejected"))


def upsert_ip_locations(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a fresh batch into the stored table by ip: batch rows replace all stored
    rows of their ip; stored rows of other ips stay. Applying a batch twice is a no-op."""
    cols = ["ip", *LOCATION_ATTRS]
    untouched = stored.select(*cols).join(batch.select("ip").distinct(), "ip", "left_anti")
    return batch.select(*cols).unionByName(untouched)


# DuckDB reference statements over event_docs and ip_ranges.
UNIQUE_IPS_SQL_CTE = f"""{RESTORED_EVENTS_SQL},
unique_ips AS (
    SELECT DISTINCT CASE WHEN json_type(doc, '$.ip') = 'VARCHAR' THEN json_extract_string(doc, '$.ip')
                         WHEN json_type(doc, '$.ip') IS NULL OR json_type(doc, '$.ip') = 'NULL' THEN NULL
                         ELSE CAST(json_extract(doc, '$.ip') AS VARCHAR) END AS ip
    FROM raw_events
),
quads AS (
    SELECT ip, CASE WHEN regexp_full_match(ip,
        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){{3}}')
        THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
           + CAST(split_part(ip, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip, '.', 4) AS BIGINT) END AS n
    FROM unique_ips WHERE ip IS NOT NULL AND ip NOT IN ('', '-')
)"""

EXTRACT_UNIQUE_IPS_SQL = f"""WITH {UNIQUE_IPS_SQL_CTE}
SELECT ip FROM unique_ips"""

VALID_IPS_SQL = f"""WITH {UNIQUE_IPS_SQL_CTE}
SELECT ip FROM quads"""

GEOLOCATE_IPS_SQL = f"""WITH {UNIQUE_IPS_SQL_CTE}
SELECT q.ip,
       CASE WHEN q.n IS NOT NULL THEN coalesce(r.country_code, '-') END AS country_code,
       CASE WHEN q.n IS NOT NULL THEN coalesce(r.country_name, '-') END AS country_name,
       CASE WHEN q.n IS NOT NULL THEN coalesce(r.region, '-') END AS region,
       CASE WHEN q.n IS NOT NULL THEN coalesce(r.city, '-') END AS city
FROM quads q LEFT JOIN ip_ranges r ON q.n BETWEEN r.ip_from AND r.ip_to"""

GEOLOCATE_UNIQUE_IPS_SQL = f"""WITH {UNIQUE_IPS_SQL_CTE}
SELECT q.ip, coalesce(r.country_code, '-') AS country_code, coalesce(r.country_name, '-') AS country_name,
       coalesce(r.region, '-') AS region, coalesce(r.city, '-') AS city
FROM quads q LEFT JOIN ip_ranges r ON q.n BETWEEN r.ip_from AND r.ip_to
WHERE q.n IS NOT NULL"""

UPSERT_IP_LOCATIONS_SQL = f"""WITH {UNIQUE_IPS_SQL_CTE},
batch AS (
    SELECT q.ip, coalesce(r.country_code, '-') AS country_code, coalesce(r.country_name, '-') AS country_name,
           coalesce(r.region, '-') AS region, coalesce(r.city, '-') AS city
    FROM quads q LEFT JOIN ip_ranges r ON q.n BETWEEN r.ip_from AND r.ip_to
    WHERE q.n IS NOT NULL
),
{LOADED_LINES_SQL},
stored AS (
    SELECT json_extract_string(line, '$.ip') AS ip, json_extract_string(line, '$.country_code') AS country_code,
           json_extract_string(line, '$.country_name') AS country_name, json_extract_string(line, '$.region') AS region,
           json_extract_string(line, '$.city') AS city
    FROM location_lines
)
SELECT * FROM batch
UNION ALL
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.ip = s.ip)"""
