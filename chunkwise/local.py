"""Small local tables built on the JVM.

``SparkSession.createDataFrame`` on a Python list goes through a Python RDD,
so every job that reads such a table starts Python workers. The small tables
this library needs (summaries, file lists, ranges) are instead written as a
SQL ``VALUES`` list and parsed once on the JVM.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _sql_literal(value, dtype: T.DataType) -> str:
    if value is None:
        return f"CAST(NULL AS {dtype.simpleString()})"
    if isinstance(dtype, T.StringType):
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{text}'"
    if isinstance(dtype, T.BooleanType):
        return "true" if value else "false"
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return f"CAST({int(value)} AS {dtype.simpleString()})"
    if isinstance(dtype, T.DecimalType):
        return f"CAST('{decimal.Decimal(value)}' AS {dtype.simpleString()})"
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return f"CAST('{float(value)!r}' AS {dtype.simpleString()})"
    if isinstance(dtype, T.TimestampType) and isinstance(value, dt.datetime):
        return f"TIMESTAMP'{value.isoformat(sep=' ')}'"
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, dt.datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    raise TypeError(f"no local literal for {dtype.simpleString()}")


def local_frame(spark: SparkSession, rows: list, schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``schema``, without Python workers."""
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f"`{f.name.replace('`', '``')}`" for f in struct.fields]
    if not rows:
        cols = ", ".join(f"{_sql_literal(None, f.dataType)} AS {n}" for f, n in zip(struct.fields, names))
        return spark.sql(f"SELECT {cols} WHERE false")
    values = ", ".join("(" + ", ".join(_sql_literal(v, f.dataType) for v, f in zip(tuple(r), struct.fields)) + ")"
                       for r in rows)
    aliases = ", ".join(f"c{i}" for i in range(len(names)))
    cols = ", ".join(f"c{i} AS {n}" for i, n in enumerate(names))
    return spark.sql(f"SELECT {cols} FROM VALUES {values} AS t({aliases})")
