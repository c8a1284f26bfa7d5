"""SQL literal rendering as native Spark column expressions.

Every function here builds a ``Column`` that runs inside the JVM (whole-stage
codegen where Spark supports it); nothing calls back into Python per row.

The literal forms are those a MySQL dump carries:

* ``NULL`` for null values.
* integers as plain decimal digits, booleans as ``1`` / ``0``.
* decimals quoted with every scale digit (``'4.90'``).
* doubles and floats unquoted, in the shortest digits that read back as the
  same value; plain notation for zero and ``1e-4 <= |x| < 1e6``, otherwise
  ``d.ddde+XX`` with at least two exponent digits; ``-0.0`` is ``-0``.
* text and bytes quoted, with exactly five bytes escaped (see ``escape_sql``).
* dates ``'YYYY-MM-DD'``; timestamps ``'YYYY-MM-DD HH:MM:SS.ffffff'``, a
  ``timestamp`` (with time zone) in UTC and a ``timestamp_ntz`` as stored.
* arrays, maps and structs as quoted JSON text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five characters escaped inside quoted values, each with its escaped
# form. The backslash must be replaced first.
SQL_ESCAPES = [
    ("\\", "\\\\"),
    ("'", "\\'"),
    ('"', '\\"'),
    ("\n", "\\n"),
    ("\r", "\\r"),
]

NULL_LITERAL = "NULL"

# Values at or above this magnitude can print with extra digits through the
# JVM's Double.toString on Java 17, as can subnormal ones; those take the exact search below.
_LONG_REPR_THRESHOLD = 1e16
_TINY_REPR_THRESHOLD = 1e-290

_EPOCH_NTZ = "1970-01-01 00:00:00"


def escape_sql(col: Column) -> Column:
    """Escape backslash, single quote, double quote, LF and CR.

    Works on raw bytes as well: a binary value cast to string keeps its bytes,
    and ``replace`` matches byte sequences, so invalid UTF-8 passes through.
    """
    out = col
    for raw, escaped in SQL_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def quote_sql(col: Column) -> Column:
    """Escape and wrap in single quotes."""
    return F.concat(F.lit("'"), escape_sql(col), F.lit("'"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _searched_literal(x: str, is_float: bool) -> str:
    """SQL text for the literal of any double or float ``x``, null excepted.

    Each step maps an array of one struct, whose fields name intermediate
    values: the digits ``d`` and decimal exponent ``e`` of the JVM's text ``j``,
    then, where that text may be too long, the least number ``b`` of digits
    that reads back as the same value.
    """
    target = "FLOAT" if is_float else "DOUBLE"
    suspect = "v.x <> 0" if is_float else (
        f"(abs(v.x) >= {_LONG_REPR_THRESHOLD!r} OR (v.x <> 0 AND abs(v.x) < {_TINY_REPR_THRESHOLD!r}))")

    def step(values: str, **fields: str) -> str:
        return f"transform({values}, v -> named_struct('x', v.x, 'j', v.j, {', '.join(f'{name!r}, {sql}' for name, sql in fields.items())}))"

    def reads(digits: str, n: str) -> str:
        return f"coalesce(try_cast(concat({digits}, 'E', CAST(v.e - {n} + 1 AS STRING)) AS {target}) = abs(v.x), false)"

    exp_text = "regexp_extract(v.j, '[eE]([+-]?[0-9]+)$', 1)"
    split = step(f"array(named_struct('x', {x}, 'j', CAST({x} AS STRING)))",
                 ip="regexp_extract(v.j, '^-?([0-9]*)', 1)", fp="regexp_extract(v.j, '^-?[0-9]*\\\\.([0-9]*)', 1)",
                 ex=f"CASE WHEN {exp_text} = '' THEN 0 ELSE CAST({exp_text} AS INT) END")
    raw = "concat(v.ip, v.fp)"
    lead_free = f"regexp_replace({raw}, '^0+', '')"
    digits = step(split, d=f"regexp_replace({lead_free}, '0+$', '')", e=f"length(v.ip) + v.ex - (length({raw}) - length({lead_free})) - 1")
    cut = "CAST(try_cast(substring(v.d, 1, q) AS BIGINT) + {} AS STRING)"
    least = f"filter(sequence(1, greatest(length(v.d), 1)), q -> {reads(cut.format(0), 'q')} OR {reads(cut.format(1), 'q')})[0]"
    sized = step(digits, d="v.d", e="v.e", b=f"CASE WHEN {suspect} THEN {least} END")
    ends = step(sized, d="v.d", e="v.e", b="v.b", low="substring(v.d, 1, v.b)", high="CAST(try_cast(substring(v.d, 1, v.b) AS BIGINT) + 1 AS STRING)")
    tail = "coalesce(try_cast(substring(v.d, v.b + 1, 64) AS DOUBLE), 0.0)"
    half = "pow(10.0, length(v.d) - v.b) / 2"
    scale = "try_cast(pow(10.0, v.e - v.b + 1) AS DECIMAL(38,0))"
    exact = "CAST(try_cast(abs(v.x) AS BIGINT) AS DECIMAL(38,0))"
    exact_low = f"({exact} - try_cast(v.low AS DECIMAL(38,0)) * {scale}) <= (try_cast(v.high AS DECIMAL(38,0)) * {scale} - {exact})"
    low_nearer = (f"coalesce(CASE WHEN abs(v.x) >= {_LONG_REPR_THRESHOLD!r} AND abs(v.x) < 9.2e18 "
                  f"THEN {exact_low} ELSE {tail} <= {half} END, {tail} <= {half})")
    use_low = f"({reads('v.low', 'v.b')} AND (NOT {reads('v.high', 'v.b')} OR {low_nearer}))"
    chosen = step(ends, d="v.d", e="v.e", b="v.b", c=f"CASE WHEN {suspect} THEN CASE WHEN {use_low} THEN v.low ELSE v.high END END")
    final = step(chosen, d=f"CASE WHEN {suspect} THEN regexp_replace(v.c, '0+$', '') ELSE v.d END",
                 e=f"CASE WHEN {suspect} AND length(v.c) > v.b THEN v.e + 1 ELSE v.e END")
    sci = ("concat(substring(v.d, 1, 1), CASE WHEN length(v.d) > 1 THEN concat('.', substring(v.d, 2)) ELSE '' END, 'e', "
           "CASE WHEN v.e < 0 THEN '-' ELSE '+' END, CASE WHEN abs(v.e) < 10 THEN '0' ELSE '' END, CAST(abs(v.e) AS STRING))")
    int_digits = "substring(rpad(v.d, greatest(length(v.d), v.e + 1), '0'), 1, v.e + 1)"
    frac_digits = "substring(v.d, v.e + 2)"
    plain_pos = f"CASE WHEN {frac_digits} = '' THEN {int_digits} ELSE concat({int_digits}, '.', {frac_digits}) END"
    magnitude = (f"CASE WHEN length(v.d) = 0 THEN '0' WHEN v.e < -4 OR v.e >= 6 THEN {sci} "
                 f"WHEN v.e >= 0 THEN {plain_pos} ELSE concat('0.', repeat('0', -v.e - 1), v.d) END")
    return (f"transform({final}, v -> CASE WHEN isnan(v.x) OR abs(v.x) = double('infinity') "
            f"THEN raise_error(concat('value cannot be written as SQL: ', v.j)) "
            f"ELSE concat(CASE WHEN startswith(v.j, '-') THEN '-' ELSE '' END, {magnitude}) END)[0]")


def double_literal(name: str, is_float: bool) -> Column:
    """SQL literal text of a double or float column; null stays null, NaN and infinity fail the job.

    The JVM's own text of most values needs no more than its last zeros cut
    off. All others take the long way, which stays inside lambda functions:
    Spark does not compile these into the method that handles a row, and
    the JVM only optimises that method while it is small.
    """
    x, text = _q(name), f"CAST({_q(name)} AS STRING)"
    # A float's text of up to six digits is the shortest one; a longer text may not be.
    short = f" AND length({text}) <= 7" if is_float else ""
    small = f"concat(CASE WHEN {x} < 0 THEN '-0.000' ELSE '0.000' END, rtrim('0', translate(substring_index({text}, 'E', 1), '-.', '')))"
    return F.expr(f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) "
                  f"WHEN ({x} = 0 OR abs({x}) >= 1e-3 AND abs({x}) < 1e6){short} THEN rtrim('.', rtrim('0', {text})) "
                  f"WHEN abs({x}) >= 1e-4 AND abs({x}) < 1e-3{short} THEN {small} "
                  f"ELSE {_searched_literal(x, is_float)} END")


def with_double_literals(df: DataFrame, specs: list[tuple[str, str, bool]]) -> DataFrame:
    """Add the SQL literal text of double or float columns.

    ``specs`` holds ``(source column, output column, is_float)``. NaN and
    infinity fail the job; null stays null.
    """
    return df.select(*[col_ref(c) for c in df.columns], *[double_literal(src, is_float).alias(out) for src, out, is_float in specs])


def double_literal_frame(df: DataFrame, column: str, out: str = "literal") -> DataFrame:
    """``df`` with ``out`` holding the literal text of one double column."""
    is_float = isinstance(df.schema[column].dataType, T.FloatType)
    return with_double_literals(df, [(column, out, is_float)])


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def utc_wall_clock(col: Column) -> Column:
    """A ``timestamp`` as the ``timestamp_ntz`` of its UTC wall clock.

    Independent of the session time zone: it goes through epoch microseconds.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch_ntz())


def ntz_to_micros(col: Column) -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch_ntz(), col)


def micros_to_ntz(col: Column) -> Column:
    return F.timestamp_add("MICROSECOND", col, _epoch_ntz())


def timestamp_format(precision: int = 6) -> str:
    if not 0 <= precision <= 6:
        raise ValueError("timestamp precision must be between 0 and 6")
    return "yyyy-MM-dd HH:mm:ss" + ("." + "S" * precision if precision else "")


def _has_bad_float(col: Column, dtype: T.DataType) -> Column | None:
    """Expression that is true when a nested float/double is NaN or infinite."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    if isinstance(dtype, T.ArrayType):
        if _has_bad_float(F.lit(None), dtype.elementType) is None:
            return None
        return F.exists(col, lambda x: F.coalesce(_has_bad_float(x, dtype.elementType), F.lit(False)))
    if isinstance(dtype, T.MapType):
        return _has_bad_float(F.map_values(col), T.ArrayType(dtype.valueType))
    if isinstance(dtype, T.StructType):
        found = [_has_bad_float(col.getField(f.name), f.dataType) for f in dtype.fields]
        found = [F.coalesce(bad, F.lit(False)) for bad in found if bad is not None]
        return reduce(lambda a, b: a | b, found) if found else None
    return None


def value_literal(col: Column, dtype: T.DataType, timestamp_precision: int = 6) -> Column:
    """SQL literal text of one non-floating column, null for null values.

    Doubles and floats have ``double_literal``.
    """
    if isinstance(dtype, T.StringType):
        return quote_sql(col)
    if isinstance(dtype, T.BinaryType):
        return quote_sql(col.cast("string"))
    if isinstance(dtype, T.BooleanType):
        return F.when(col.isNull(), F.lit(None).cast("string")).when(col, F.lit("1")).otherwise(F.lit("0"))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("string")
    if isinstance(dtype, T.DecimalType):
        return F.concat(F.lit("'"), col.cast("string"), F.lit("'"))
    if isinstance(dtype, T.DateType):
        return F.concat(F.lit("'"), F.date_format(col, "yyyy-MM-dd"), F.lit("'"))
    if isinstance(dtype, T.TimestampNTZType):
        return F.concat(F.lit("'"), F.date_format(col, timestamp_format(timestamp_precision)), F.lit("'"))
    if isinstance(dtype, T.TimestampType):
        return F.concat(F.lit("'"), F.date_format(utc_wall_clock(col), timestamp_format(timestamp_precision)), F.lit("'"))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        bad = _has_bad_float(col, dtype)
        text = quote_sql(F.to_json(col))
        if bad is not None:
            text = F.when(
                F.coalesce(bad, F.lit(False)),
                F.raise_error(F.lit("a nested value holds NaN or infinity, which SQL cannot store")),
            ).otherwise(text)
        return text
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        raise TypeError("floating columns are rendered by double_literal")
    raise TypeError(f"no SQL literal form for Spark type {dtype.simpleString()}")


def check_renderable(schema: T.StructType, columns: list[str] | None = None) -> None:
    """Fail before any job runs when a column type has no SQL literal form."""
    for name in columns or schema.names:
        dtype = schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            continue
        value_literal(F.lit(None), dtype)


def with_tuple_sql(df: DataFrame, out: str = "tuple_sql", columns: list[str] | None = None,
                   timestamp_precision: int = 6) -> DataFrame:
    """Add ``out``: the row as ``(v1,v2,...)``, literals joined by ``,``.

    ``columns`` (default: all, in table order) are rendered; the other
    columns of ``df`` are kept as they are.
    """
    schema = df.schema
    names = list(columns or schema.names)
    check_renderable(schema, names)
    parts = []
    for name in names:
        dtype = schema[name].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            lit = double_literal(name, isinstance(dtype, T.FloatType))
        else:
            lit = value_literal(col_ref(name), dtype, timestamp_precision)
        parts.append(F.coalesce(lit, F.lit(NULL_LITERAL)))
    tuple_col = F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")")).alias(out)
    return df.select(*[col_ref(c) for c in df.columns], tuple_col)


def _quoted_ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def col_ref(name: str) -> Column:
    """Column reference safe for names holding dots, spaces or backticks."""
    return F.col(_quoted_ref(name))
