"""Joins that stay balanced when one key holds a large share of the rows.

A left join on a key where one value (a guest customer id, a shared NAT address)
carries a big share of the left rows sends all of them to one task. The salted
join spreads those rows over as many salts as the key's row count asks for, by a
deterministic hash of the row, and replicates only the hot keys' right rows once per
salt; every other key joins as usual. Each left row still meets every matching right
row exactly once, so the result equals the plain join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# About how many left rows with one key a task may get.
ROWS_PER_SALT = 1_000_000


def hot_keys(df: DataFrame, keys: list[str], rows: int = ROWS_PER_SALT) -> dict[str, dict]:
    """For each column in ``keys``, its values with more than ``rows`` rows and their numbers of salts.

    NULL is among them if it is as frequent. One aggregation with map-side partial counts
    serves all columns; only the hot keys reach the driver, at most one for ``rows`` rows.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(k).alias("name"), F.col(k).cast("string").alias("value")) for k in keys]))
    counts = df.select(pairs.alias("k")).groupBy("k.name", "k.value").agg(F.count(F.lit(1)).alias("n"))
    hot: dict[str, dict] = {k: {} for k in keys}
    for r in counts.filter(F.col("n") > rows).collect():
        hot[r["name"]][r["value"]] = -(-r["n"] // rows)
    return hot


def _row_hash(df: DataFrame) -> Column:
    """A deterministic per-row hash, so a recomputed task picks the same salts."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: dict) -> DataFrame:
    """``left.join(right, key, "left")`` with each key in ``hot`` spread over its number of salts."""
    if not hot:
        return left.join(right, key, "left")
    sizes = F.broadcast(left.sparkSession.createDataFrame(list(hot.items()), "_hot string, _salts long"))
    same = F.col(key).cast("string").eqNullSafe(F.col("_hot"))
    salts = F.coalesce("_salts", F.lit(1))
    salted_left = left.withColumn("_row", _row_hash(left)).join(sizes, same, "left").withColumn(
        "_salt", F.pmod("_row", salts)).drop("_row", "_hot", "_salts")
    # A NULL key matches nothing, so its right rows need no copies.
    salted_right = right.filter(F.col(key).isNotNull()).join(sizes, same, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))).drop("_hot", "_salts")
    return salted_left.join(salted_right, [key, "_salt"], "left").drop("_salt")
