"""Rendering of loosely typed JSON values held in VARIANT columns.

The export renders every scalar the way Python's ``str`` does after ``json.loads``:
JSON null becomes ``''``, booleans ``'True'`` / ``'False'``, integers their digits,
other numbers the shortest round-trip decimal with ``'.0'`` on whole values, strings
unchanged, and containers their compact JSON text. An absent key stays SQL NULL.

The renderers are built as Spark SQL expression text (``sql_*`` functions take and
return SQL) and turned into Columns with ``F.expr``: a wide projection is then parsed
once inside the JVM instead of being assembled from thousands of Column objects.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_names = itertools.count()
# Path of the hex text inside an object id.
OID_PATH = "$['$oid']"


def fresh(prefix: str = "x") -> str:
    """A lambda variable name that no other part of an expression uses."""
    return f"_{prefix}{next(_names)}"


def quote(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# Numbers written as floats that a VARIANT would hold as decimals without their sign or point:
# negative zeros, and those with 19 digits or more. They must lie outside of quoted text, so an
# even number of quotes follows.
LOST_FLOATS = r"(-0[.]0+|[0-9]{19,}[.][0-9]+)(?![0-9eE])"
QUOTED_REST = r'(?=[^"]*+(?:"(?:[^"\\]++|\\.)*+"[^"]*+)*+$)'


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT, NULL when it is not valid JSON.

    An exponent is added to the floats that would otherwise be taken for integers.
    """
    text = F.col(text) if isinstance(text, str) else text
    floats = F.regexp_replace(text, f"(?s){LOST_FLOATS}{QUOTED_REST}", "$1e0")
    return F.try_parse_json(F.when(text.rlike(LOST_FLOATS), floats).otherwise(text))


def with_parsed(df: DataFrame, text: str = "doc", out: str = "_v") -> DataFrame:
    """Add ``out``, the VARIANT parse of column ``text``, evaluated exactly once per row.

    The parse sits in a ``Generate`` node, so filters and projections over the variant
    are not rewritten into copies of the parse when the optimizer pushes them down.
    """
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(out))


def sql_field(v: str, name: str) -> str:
    """Top-level value ``name`` of variant ``v``; SQL NULL when the key is absent."""
    return f"try_variant_get({v}, {quote('$[' + quote(name) + ']')})"


def sql_fields(v: str, names: tuple[str, ...]) -> dict[str, str]:
    """Like :func:`sql_field` for many ``names`` of one variant, which is searched once for all."""
    found = f"try_variant_get({v}, '$', {quote('struct<' + ','.join(ident(n) + ':variant' for n in names) + '>')})"
    return {n: f"{found}.{ident(n)}" for n in names}


def sql_kind(x: str) -> str:
    """Type class of a variant: VOID, STRING, BIGINT, DECIMAL, DOUBLE, FLOAT, BOOLEAN, ARRAY, OBJECT."""
    return f"substring_index(substring_index(schema_of_variant({x}), '<', 1), '(', 1)"


def sql_is_object(x: str) -> str:
    return f"({sql_kind(x)} = 'OBJECT')"


def sql_python_float_text(d: str) -> str:
    """Python's ``repr`` of double ``d``: fixed notation with at least one fractional
    digit for 1e-4 <= |d| < 1e16, else ``<mantissa>e<sign><two or more digits>``; numbers
    too large for a double are ``inf`` and ``-inf``."""
    java = f"cast({d} AS string)"
    exp = f"try_cast(regexp_extract({java}, 'E(-?[0-9]+)$', 1) AS int)"
    fixed = (f"regexp_replace(regexp_replace(cast(cast({d} AS decimal(38,20)) AS string), '0+$', ''), "
             f"'[.]$', '.0')")
    sci = (f"concat(regexp_replace(regexp_extract({java}, '^(-?[0-9.]+)E', 1), '[.]0$', ''), 'e', "
           f"CASE WHEN {exp} < 0 THEN '-' ELSE '+' END, lpad(cast(abs({exp}) AS string), 2, '0'))")
    return (f"CASE WHEN {d} IS NULL THEN NULL WHEN {d} = 0 THEN {java} "
            f"WHEN abs({d}) = double('Infinity') THEN if({d} > 0, 'inf', '-inf') "
            f"WHEN abs({d}) >= 1e-4 AND abs({d}) < 1e16 THEN {fixed} ELSE {sci} END")


def _sql_is_long_integer(x: str) -> str:
    """Whether ``x`` is an integer beyond 64 bits, which a variant holds as a decimal."""
    plain = f"variant_get({x}, '$', 'string')"
    return (f"({sql_kind(x)} = 'DECIMAL' AND NOT contains({plain}, '.') "
            f"AND try_cast({plain} AS decimal(38, 0)) NOT BETWEEN -9223372036854775808BD AND 9223372036854775807BD)")


def sql_json_text(x: str) -> str:
    """A string's own text; any other value as JSON."""
    return f"CASE WHEN {sql_kind(x)} = 'STRING' THEN variant_get({x}, '$', 'string') ELSE to_json({x}) END"


def sql_text(x: str) -> str:
    """Export text of variant ``x``; SQL NULL only when the value is absent.

    The float branch is evaluated through a one-element ``transform``: its body is
    interpreted rather than compiled, which keeps generated code small, and numbers
    that need it are rare.
    """
    k, name = sql_kind(x), f"schema_of_variant({x})"
    plain = f"variant_get({x}, '$', 'string')"
    d = fresh("d")
    as_float = f"element_at(transform(array(variant_get({x}, '$', 'double')), {d} -> {sql_python_float_text(d)}), 1)"
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS string) "
        f"WHEN {name} IN ('STRING', 'BIGINT') THEN {plain} "
        f"WHEN {name} = 'VOID' THEN '' "
        f"WHEN {name} = 'BOOLEAN' THEN CASE WHEN variant_get({x}, '$', 'boolean') THEN 'True' ELSE 'False' END "
        f"WHEN {_sql_is_long_integer(x)} THEN {plain} "
        f"WHEN {k} = 'DECIMAL' AND NOT contains({plain}, '.') THEN concat({plain}, '.0') "
        f"WHEN {k} IN ('DECIMAL', 'DOUBLE', 'FLOAT') THEN {as_float} "
        f"ELSE to_json({x}) END"
    )


def sql_text0(x: str) -> str:
    """Like :func:`sql_text`, with an absent value written as ``''``."""
    return f"coalesce({sql_text(x)}, '')"


def sql_type_name(x: str) -> str:
    """JSON type name used by the raw profiles: objectId, object, array, string, int,
    double, bool or null; NULL when the value is absent."""
    k = sql_kind(x)
    return (
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS string) WHEN {k} = 'VOID' THEN 'null' "
        f"WHEN {k} = 'STRING' THEN 'string' WHEN {k} = 'BIGINT' OR {_sql_is_long_integer(x)} THEN 'int' "
        f"WHEN {k} IN ('DECIMAL', 'DOUBLE', 'FLOAT') THEN 'double' WHEN {k} = 'BOOLEAN' THEN 'bool' "
        f"WHEN {k} = 'ARRAY' THEN 'array' "
        f"WHEN {k} = 'OBJECT' THEN CASE WHEN try_variant_get({x}, {quote(OID_PATH)}) IS NOT NULL "
        f"THEN 'objectId' ELSE 'object' END ELSE lower({k}) END"
    )


def sql_object_id(x: str) -> str:
    """Text of a document id: the ``$oid`` of an object id, else the value as text."""
    return f"coalesce(try_variant_get({x}, {quote(OID_PATH)}, 'string'), {sql_text(x)})"


# Column forms over named columns.

def field(v: str, name: str) -> Column:
    return F.expr(sql_field(ident(v), name))


def kind(v: str) -> Column:
    return F.expr(sql_kind(ident(v)))


def to_text(v: str) -> Column:
    return F.expr(sql_text(ident(v)))


def type_name(v: str) -> Column:
    return F.expr(sql_type_name(ident(v)))
