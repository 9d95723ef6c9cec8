"""Readers of landed JSONL lines: the fixed summary schema and schema inference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickgem.functions.options import OPTION_TYPE
from clickgem.schemas import CART_LINE_FIELDS, CART_TYPE, SUMMARY_SCHEMA, SUMMARY_TEXT_FIELDS

INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _fail_unless_object(line: Column, file_name: Column, line_no: Column) -> Column:
    """NULL for a JSON object line; raises, naming the file and line, for anything else."""
    is_object = F.json_object_keys(line).isNotNull()
    return F.when(~F.coalesce(is_object, F.lit(False)), F.raise_error(F.concat(
        F.lit("corrupt landed line in "), F.coalesce(file_name, F.lit("?")),
        F.lit(" at line "), F.coalesce(line_no.cast("string"), F.lit("?")))))


def read_landed_events(lines: DataFrame, loaded: Column | None = None) -> DataFrame:
    """Parse summary lines with the fixed 32-field schema.

    Unknown keys are ignored; absent text fields are NULL; absent or null arrays and
    absent cart-line options are ``[]``. A line that is not a JSON object fails the
    read with an error naming its file. ``loaded`` tells the lines to check; a condition on
    a column that a join adds keeps the optimizer from checking lines before that join.
    """
    parsed = F.from_json(F.col("line"), SUMMARY_SCHEMA)
    bad = _fail_unless_object(F.col("line"), F.col("file_name"), F.col("line_no"))
    checked = lines.select(parsed.alias("r"), (bad if loaded is None else F.when(loaded, bad)).alias("_bad"))
    r = F.col("r")
    empty_opt = F.array().cast(OPTION_TYPE)
    cart = F.transform(
        F.coalesce(r.getField("cart_products"), F.array().cast(CART_TYPE)),
        lambda l: F.struct(*[l.getField(n).alias(n) for n in CART_LINE_FIELDS],
                           F.coalesce(l.getField("option"), empty_opt).alias("option")))
    return checked.filter(F.col("_bad").isNull()).select(
        *[r.getField(n).alias(n) for n in SUMMARY_TEXT_FIELDS],
        F.coalesce(r.getField("option"), empty_opt).alias("option"),
        cart.cast(CART_TYPE).alias("cart_products"),
    )


def infer_types(lines: DataFrame) -> dict[str, str]:
    """Column types over all lines: bigint, double or string per key.

    bigint when every non-null value is an integer within 64 bits (number or text of
    an optional '-' and digits); else double when every non-null value is a decimal;
    else string. One aggregate pass; only the key-to-type map reaches the driver.
    """
    kv = lines.select(F.explode(F.from_json(F.col("line"), "map<string,string>")).alias("k", "v"))
    v = F.col("v")
    stats = kv.groupBy("k").agg(
        F.count(v).alias("n"),
        F.count_if(v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()).alias("n_int"),
        F.count_if(v.rlike(DECIMAL_TEXT) & v.try_cast("double").isNotNull()).alias("n_dec"),
    )
    types = {}
    for row in stats.collect():
        n = row["n"]
        if n and row["n_int"] == n:
            types[row["k"]] = "bigint"
        elif n and row["n_dec"] == n:
            types[row["k"]] = "double"
        else:
            types[row["k"]] = "string"
    return types


def read_landed_inferred(lines: DataFrame, preferred_order: tuple[str, ...] = ()) -> DataFrame:
    """Parse JSONL lines with inferred column types; unknown keys become columns.

    Columns come in ``preferred_order`` first, then any other keys sorted by name.
    """
    types = infer_types(lines)
    names = [n for n in preferred_order if n in types] + sorted(k for k in types if k not in preferred_order)
    names += [n for n in preferred_order if n not in types]
    m = F.from_json(F.col("line"), "map<string,string>")
    parsed = lines.select(m.alias("m"))
    cols = []
    for n in names:
        value = F.try_element_at(F.col("m"), F.lit(n))
        t = types.get(n, "string")
        cols.append((value if t == "string" else value.try_cast(t)).alias(n))
    return parsed.select(*cols)
