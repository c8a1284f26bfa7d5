"""Check data tables against their catalog definition before exporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.local import local_frame
from chunkwise.functions.literals import col_ref
from chunkwise.operators.profile import find_unrenderable_values
from chunkwise.sources.catalog import spark_types

VALIDATION_SCHEMA = ("table_name string, column_name string, in_catalog boolean, in_data boolean, "
                     "position_ok boolean, type_ok boolean, n_null long, null_ok boolean")


def spark_type_name(dtype: T.DataType) -> str:
    """The type names ``spark_types`` uses (``byte``, ``short``, ``long``, ...)."""
    names = {T.ByteType: "byte", T.ShortType: "short", T.IntegerType: "int", T.LongType: "long",
             T.BooleanType: "boolean", T.FloatType: "float", T.DoubleType: "double", T.DateType: "date",
             T.TimestampNTZType: "timestamp_ntz", T.TimestampType: "timestamp", T.StringType: "string",
             T.BinaryType: "binary"}
    for cls, name in names.items():
        if type(dtype) is cls:
            return name
    if isinstance(dtype, T.DecimalType):
        return f"decimal({dtype.precision},{dtype.scale})"
    return dtype.simpleString()


def validate_table(spark: SparkSession, schema_name: str, table: str, df: DataFrame,
                   catalog_tables: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """One row per column name found in the data or the catalog."""
    expected = (spark_types(catalog_tables, catalog_columns)
                .where((F.col("table_schema") == schema_name) & (F.col("table_name") == table))
                .select("column_name", F.col("ordinal_position").alias("cat_pos"), "spark_type", "nullable"))
    data_cols = local_frame(spark, 
        [(f.name, i + 1, spark_type_name(f.dataType)) for i, f in enumerate(df.schema.fields)],
        "column_name string, data_pos int, data_type string")
    if df.columns:
        nulls = df.agg(*[F.count_if(col_ref(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)])
        null_rows = nulls.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n_null"))
            for i, c in enumerate(df.columns)])).alias("x")).select("x.*")
    else:
        null_rows = local_frame(spark, [], "column_name string, n_null long")
    joined = expected.join(data_cols, on="column_name", how="full_outer").join(null_rows, on="column_name", how="left")
    in_cat, in_data = F.col("cat_pos").isNotNull(), F.col("data_pos").isNotNull()
    return joined.select(
        F.lit(table).alias("table_name"), "column_name", in_cat.alias("in_catalog"), in_data.alias("in_data"),
        F.coalesce(F.col("cat_pos") == F.col("data_pos"), F.lit(False)).alias("position_ok"),
        F.coalesce(F.col("spark_type") == F.col("data_type"), F.lit(False)).alias("type_ok"),
        F.col("n_null"),
        (in_cat & in_data & (F.col("nullable") | (F.col("n_null") == 0))).alias("null_ok"),
    )


def refuse_invalid(report: DataFrame) -> None:
    """Raise when any check of a validation report is false."""
    bad = report.where(~(F.col("in_catalog") & F.col("in_data") & F.col("position_ok") & F.col("type_ok")
                         & F.col("null_ok"))).select("table_name", "column_name").collect()
    if bad:
        names = ", ".join(f"{r.table_name}.{r.column_name}" for r in bad)
        raise ValueError(f"tables do not match their catalog definition: {names}")


def refuse_unrenderable(df: DataFrame, table: str) -> None:
    """Raise when a column holds NaN or infinite numbers, naming each such column."""
    kinds = [f.dataType.jsonValue() for f in df.schema.fields]
    if not any("float" in str(k) or "double" in str(k) for k in kinds):
        return
    bad = find_unrenderable_values(df, table, None).groupBy("column_name").count().orderBy("column_name").collect()
    if bad:
        names = ", ".join(f"{table}.{r.column_name} ({r['count']} values)" for r in bad)
        raise ValueError(f"NaN and infinite numbers cannot be written as SQL: {names}")
