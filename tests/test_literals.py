"""SQL literal rendering against independent Python models."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.literals import double_literal_frame, with_tuple_sql
from chunkwise.operators.render import escape_columns, render_rows


def go_g(x: float) -> str:
    """The shortest-digit ``%g`` form, from Python's shortest repr."""
    if x == 0:
        return "-0" if math.copysign(1, x) < 0 else "0"
    t = decimal.Decimal(repr(x)).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0")
    e = len(t.digits) + t.exponent - 1
    sign = "-" if t.sign else ""
    if e < -4 or e >= 6:
        mant = digits[0] + ("." + digits[1:] if len(digits) > 1 else "")
        return f"{sign}{mant}e{'-' if e < 0 else '+'}{abs(e):02d}"
    text = format(decimal.Decimal(repr(x)), "f")
    if "." in text:
        text = text.rstrip("0").rstrip(".")
    return text


def test_double_literals_match_shortest_model(spark):
    rng = random.Random(11)
    values = [rng.random() * 10 ** rng.uniform(-9, 24) * rng.choice([1, -1]) for _ in range(3000)]
    values += [17.0, 123456.78, 1234567.0, 0.0001, 0.00001, -0.0, 0.0, 1e22, 5e-324, 1e16, 999999.5,
               1e6, 100.0, 1.5e-05, 9.999e-5, 1.7976931348623157e308, 4.085264212548081e16, 2.2250738585072014e-308]
    df = spark.createDataFrame(list(enumerate(values)), "i long, x double")
    got = {r.i: r.literal for r in double_literal_frame(df, "x").collect()}
    for i, v in enumerate(values):
        assert got[i] == go_g(v), v


def test_documented_double_examples(spark):
    df = spark.createDataFrame([(17.0,), (123456.78,), (1234567.0,), (0.0001,), (0.00001,), (-0.0,)], "x double")
    assert [r.literal for r in double_literal_frame(df, "x").collect()] == [
        "17", "123456.78", "1.234567e+06", "0.0001", "1e-05", "-0"]


def test_nan_and_infinity_fail(spark):
    for bad in (float("nan"), float("inf"), float("-inf")):
        df = spark.createDataFrame([(bad,)], "x double")
        with pytest.raises(Exception):
            double_literal_frame(df, "x").collect()


def test_float_column_uses_its_own_digits(spark):
    df = spark.createDataFrame([(0.1,), (1e10,), (3.4028235e38,)], T.StructType([T.StructField("x", T.FloatType())]))
    assert [r.literal for r in double_literal_frame(df, "x").collect()] == ["0.1", "1e+10", "3.4028235e+38"]


def test_floats_of_few_digits_keep_them_at_every_size(spark):
    rng = random.Random(12)
    values = [round(rng.uniform(1, 10), rng.randrange(6)) * 10.0 ** rng.randrange(-8, 9) * rng.choice([1, -1]) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(values)), "i long, v double").selectExpr("i", "CAST(v AS FLOAT) AS x")
    got = {r.i: r.literal for r in double_literal_frame(df, "x").collect()}
    for i, v in enumerate(values):
        assert got[i] == go_g(float(str(np.float32(v)))), v


def test_rows_with_doubles_are_rendered_by_methods_that_the_jvm_optimises(spark, capsys):
    """HotSpot only ever interprets methods of more than 8,000 bytes."""
    df = spark.range(3).selectExpr("id", "id / 7 AS a", "id / 9 AS b", "timestamp_micros(id) AS t", "CAST(id AS DECIMAL(9, 2)) AS d")
    with_tuple_sql(df).explain("codegen")
    assert all(int(n) < 8000 for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))


def test_value_literals_of_every_kind(spark):
    schema = T.StructType([
        T.StructField("s", T.StringType()), T.StructField("i", T.LongType()), T.StructField("b", T.BooleanType()),
        T.StructField("d", T.DecimalType(4, 2)), T.StructField("ts", T.TimestampNTZType()),
        T.StructField("day", T.DateType()), T.StructField("raw", T.BinaryType()),
    ])
    rows = [
        (None, -42, True, decimal.Decimal("4.90"), dt.datetime(2024, 1, 2, 3, 4, 5, 120000), dt.date(2024, 1, 2),
         bytes([0xFF, 0x27, 0x00])),
        ("", 0, False, decimal.Decimal("-0.50"), None, None, None),
        ("NULL", None, None, None, None, None, b""),
        ("it's", 1, None, None, None, None, None),
        ('a"b', 2, None, None, None, None, None),
        ("a\\b", 3, None, None, None, None, None),
        ("a\nb\r", 4, None, None, None, None, None),
        ("tab\tnul\x00sub\x1aé中😀", 5, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    got = [bytes(r.t) for r in with_tuple_sql(df).select(F.col("tuple_sql").cast("binary").alias("t")).collect()]
    assert got[0] == b"(NULL,-42,1,'4.90','2024-01-02 03:04:05.120000','2024-01-02','" + bytes([0xFF, 0x5C, 0x27, 0x00]) + b"')"
    assert got[1] == b"('',0,0,'-0.50',NULL,NULL,NULL)"
    assert got[2] == b"('NULL',NULL,NULL,NULL,NULL,NULL,'')"
    assert got[3].startswith(b"('it\\'s',")
    assert got[4].startswith(b"('a\\\"b',")
    assert got[5].startswith(b"('a\\\\b',")
    assert got[6].startswith(b"('a\\nb\\r',")
    assert got[7].startswith(("('tab\tnul\x00sub\x1aé中😀',").encode())


def test_timestamp_with_zone_renders_in_utc_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("SELECT TIMESTAMP'2024-01-02 03:04:05.5 UTC' AS t")
        assert render_rows(df).first().tuple_sql == "('2024-01-02 03:04:05.500000')"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_arrays_render_as_quoted_json(spark):
    schema = T.StructType([T.StructField("v", T.LongType()), T.StructField("e", T.ArrayType(T.FloatType()))])
    df = spark.createDataFrame([(1, [0.5, -1.25]), (2, None)], schema)
    got = [r.tuple_sql for r in render_rows(df).orderBy("tuple_sql").collect()]
    assert got == ["(1,'[0.5,-1.25]')", "(2,NULL)"]


def test_escape_columns_leaves_other_columns(spark):
    df = spark.createDataFrame([(1, "x'\\\n"), (2, None)], "id long, s string")
    out = escape_columns(df).orderBy("id").collect()
    assert out[0].s == "x\\'\\\\\\n" and out[1].s is None and out[0].id == 1
