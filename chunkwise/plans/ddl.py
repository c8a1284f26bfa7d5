"""CREATE TABLE text for sources without server DDL: from the catalog, or from a Spark schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.identifiers import quote_identifier, quote_identifier_col


def mysql_type(dtype: T.DataType) -> str:
    """MySQL column type holding every value of a Spark type."""
    if isinstance(dtype, T.BooleanType):
        return "tinyint(1)"
    if isinstance(dtype, T.ByteType):
        return "tinyint"
    if isinstance(dtype, T.ShortType):
        return "smallint"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.FloatType):
        return "float"
    if isinstance(dtype, T.DoubleType):
        return "double"
    if isinstance(dtype, T.DecimalType):
        if dtype.precision > 65:
            raise TypeError("MySQL decimals hold at most 65 digits")
        return f"decimal({dtype.precision},{dtype.scale})"
    if isinstance(dtype, T.StringType):
        return "longtext"
    if isinstance(dtype, T.BinaryType):
        return "longblob"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.TimestampNTZType):
        return "datetime(6)"
    if isinstance(dtype, T.TimestampType):
        # rendered in UTC; datetime avoids TIMESTAMP's 2038 limit
        return "datetime(6)"
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return "json"
    raise TypeError(f"no MySQL type for Spark type {dtype.simpleString()}")


def derive_create_table(schema: T.StructType, table: str, split_key: str | None = None,
                        primary_key: tuple[str, ...] | list[str] = ()) -> str:
    """``CREATE TABLE`` from the columns, with the declared key as primary key.

    Columns are ``NOT NULL`` when Spark marks them non-nullable, and the
    primary-key columns always are.
    """
    key = tuple(primary_key) or ((split_key,) if split_key else ())
    lines = []
    for f in schema.fields:
        not_null = (not f.nullable) or f.name in key
        lines.append(f"  {quote_identifier(f.name)} {mysql_type(f.dataType)}{' NOT NULL' if not_null else ''}")
    if key:
        lines.append(f"  PRIMARY KEY ({', '.join(quote_identifier(k) for k in key)})")
    body = ",\n".join(lines)
    return f"CREATE TABLE {quote_identifier(table)} (\n{body}\n) ENGINE=InnoDB DEFAULT CHARSET=utf8mb4"


def derived_definitions(tables: dict[str, tuple[DataFrame, str | None]]) -> list[tuple[str, str | None, str]]:
    """``(table_name, split_key, create_statement)`` per table, from schemas."""
    return [(name, key, derive_create_table(df.schema, name, key)) for name, (df, key) in sorted(tables.items())]


def definitions_from_catalog(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """``(table_schema, table_name, create_statement)`` for every base table that has columns.

    Types, nullability and extras are the catalog's own; keys, engine and
    collation follow. The catalog marks key columns one by one, so a unique or
    plain key over several columns appears as a key on its first one.
    """
    names = ["table_schema", "table_name"]
    base = tables.where(F.col("table_type") == "BASE TABLE").select(*names, "engine", "table_collation").dropDuplicates(names)
    fields = ["ordinal_position", "column_name", "column_type", "data_type", "column_key", "is_nullable", "extra"]
    listed = columns.groupBy(*names).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("c"))

    def column_line(c: Column) -> Column:
        null = F.when(c["is_nullable"] == "YES", F.lit("NULL")).otherwise(F.lit("NOT NULL"))
        return F.concat_ws(" ", quote_identifier_col(c["column_name"]), c["column_type"], null, F.nullif(c["extra"], F.lit("")))

    def key_line(c: Column) -> Column:
        kind = (F.when(c["column_key"] == "UNI", F.lit("UNIQUE KEY")).when(F.lower(c["data_type"]) == "geometry", F.lit("SPATIAL KEY"))
                .otherwise(F.lit("KEY")))
        return F.concat(kind, F.lit(" ("), quote_identifier_col(c["column_name"]), F.lit(")"))

    primary = F.transform(F.filter("c", lambda c: c["column_key"] == "PRI"), lambda c: quote_identifier_col(c["column_name"]))
    primary_line = F.when(F.size(primary) > 0, F.array(F.concat(F.lit("PRIMARY KEY ("), F.concat_ws(",", primary), F.lit(")")))).otherwise(F.array())
    keys = F.transform(F.filter("c", lambda c: c["column_key"].isin("UNI", "MUL")), key_line)
    lines = F.concat(F.transform("c", column_line), primary_line.cast("array<string>"), keys)
    ends = [F.coalesce(F.concat(F.lit(word), F.col(c)), F.lit("")) for word, c in ((" ENGINE=", "engine"), (" COLLATE=", "table_collation"))]
    return base.join(listed, names).select(*names, F.concat(
        F.lit("CREATE TABLE "), quote_identifier_col(F.col("table_name")), F.lit(" (\n  "), F.concat_ws(",\n  ", lines), F.lit("\n)"),
        *ends).alias("create_statement"))
