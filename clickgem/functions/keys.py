"""Surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lowercase hex MD5 of the parts as text joined by '-', a NULL part written as a marker."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_PART))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
