"""Parsing of locale-formatted price text into numbers.

Rules, first match on the whole text wins (ASCII digits; a trailing newline does
not match):

1. 1-3 digits, ``,ddd`` groups, ``.dd``  -> drop commas            (1,234.56)
2. 1-3 digits, ``.ddd`` groups, ``,dd``  -> drop dots, comma to point (1.234,56)
3. digits ``.dd``                         -> as is                    (1234.56)
4. digits ``,dd``                         -> comma to point           (1234,56)
5. otherwise keep only digits and points; NULL when that is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMA_GROUPS_POINT_DECIMALS = r"^[0-9]{1,3}(,[0-9]{3})*\.[0-9]{2}\z"
POINT_GROUPS_COMMA_DECIMALS = r"^[0-9]{1,3}(\.[0-9]{3})*,[0-9]{2}\z"
POINT_DECIMALS = r"^[0-9]+\.[0-9]{2}\z"
COMMA_DECIMALS = r"^[0-9]+,[0-9]{2}\z"
NOT_DIGIT_OR_POINT = r"[^0-9.]"


def parse_price(price: Column) -> Column:
    """The numeric value of a price text, by the five ordered rules."""
    return (
        F.when(price.rlike(COMMA_GROUPS_POINT_DECIMALS), F.replace(price, F.lit(","), F.lit("")).try_cast("double"))
        .when(price.rlike(POINT_GROUPS_COMMA_DECIMALS),
              F.replace(F.replace(price, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast("double"))
        .when(price.rlike(POINT_DECIMALS), price.try_cast("double"))
        .when(price.rlike(COMMA_DECIMALS), F.replace(price, F.lit(","), F.lit(".")).try_cast("double"))
        .otherwise(F.regexp_replace(price, NOT_DIGIT_OR_POINT, "").try_cast("double"))
    )
