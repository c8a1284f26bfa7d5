"""Export a table although some of its numbers cannot be written as SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.literals import col_ref
from chunkwise.sinks.sqlfiles import DumpOptions, DumpResult, dump_table
from chunkwise.spec import TableSpec
from chunkwise.storage import new_scratch_dir


def _trouble(value: Column, dtype: T.DataType) -> Column | None:
    """Why a value cannot be written, null if it can; None for types without such values."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        infinite = F.lit(float("inf"))
        return F.when(F.isnan(value), F.lit("nan")).when(value == infinite, F.lit("+infinity")).when(value == -infinite, F.lit("-infinity"))
    if isinstance(dtype, T.ArrayType) and _trouble(F.lit(None), dtype.elementType) is not None:
        return F.get(F.filter(F.transform(value, lambda x: _trouble(x, dtype.elementType)), lambda r: r.isNotNull()), F.lit(0))
    if isinstance(dtype, T.StructType):
        found = [r for f in dtype.fields if (r := _trouble(value.getField(f.name), f.dataType)) is not None]
        return F.coalesce(*found) if found else None
    return None


def unwritable_reason(schema: T.StructType) -> Column:
    """``nan``, ``+infinity`` or ``-infinity`` for a row that holds such a number, after its first one; else null."""
    found = [r for f in schema.fields if (r := _trouble(col_ref(f.name), f.dataType)) is not None]
    return F.coalesce(*found, F.lit(None).cast("string"))


def dump_with_quarantine(df: DataFrame, spec: TableSpec, dest: str, quarantine: str, options: DumpOptions | None = None,
                         work_dir: str | None = None) -> tuple[DumpResult, DataFrame]:
    """Dump every sound row of a table and write the others, unchanged, to the new table ``quarantine``.

    The table is copied once, so each row is in exactly one of both places.
    Chunks are made from the sound rows alone: the files are those of a table
    that never held the others.
    """
    spark = df.sparkSession
    copy = new_scratch_dir(spark, "copy", work_dir)
    df.write.parquet(copy)
    rows = spark.read.schema(df.schema).parquet(copy)
    reason = unwritable_reason(df.schema)
    rows.where(reason.isNotNull()).write.mode("errorifexists").parquet(quarantine)
    result = dump_table(rows.where(reason.isNull()), spec, dest, options, work_dir)
    return result, spark.read.schema(df.schema).parquet(quarantine)
