"""The server catalog as DataFrames: table selection, split keys and types.

A catalog is three tables shaped like ``information_schema``: tables
(``table_schema, table_name, table_type, engine, table_rows, ...``), columns
(``table_schema, table_name, column_name, ordinal_position, data_type,
column_type, column_key, is_nullable, ...``) and DDL (``table_schema,
table_name, create_statement``). Over JDBC they come from the server's
``information_schema``; here any DataFrames of those shapes will do.

All name comparisons are exact: case, spaces and Unicode matter.
"""

from __future__ import annotations

import re

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.local import local_frame
from chunkwise.functions.identifiers import quote_identifier_col
from chunkwise.operators.chunks import estimated_chunks

BASE_TABLE = "BASE TABLE"
# Never exported: the performance schema and the server's two log tables.
EXCLUDED_SCHEMAS = ["performance_schema"]
EXCLUDED_TABLES = [("mysql", "slow_log"), ("mysql", "general_log")]
# Column types that can split a table into key ranges.
SPLIT_KEY_TYPES = ["tinyint", "smallint", "mediumint", "int", "bigint", "timestamp"]

NAME_COLS = ["table_schema", "table_name"]


@dataclass(frozen=True)
class ServerCatalog:
    tables: DataFrame
    columns: DataFrame
    ddl: DataFrame | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "ServerCatalog":
        return cls(spark.read.parquet(f"{root}/catalog_tables.parquet"),
                   spark.read.parquet(f"{root}/catalog_columns.parquet"),
                   spark.read.parquet(f"{root}/catalog_ddl.parquet"))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict) -> "ServerCatalog":
        """Read the catalog from a MySQL server's ``information_schema``."""
        def q(sql: str) -> DataFrame:
            return spark.read.jdbc(url, f"({sql}) AS t", properties=properties)
        tables = q("SELECT TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name, TABLE_TYPE AS table_type, "
                   "ENGINE AS engine, TABLE_COLLATION AS table_collation, TABLE_ROWS AS table_rows, "
                   "DATA_LENGTH AS data_length, INDEX_LENGTH AS index_length, CREATE_TIME AS create_time "
                   "FROM information_schema.TABLES")
        columns = q("SELECT TABLE_SCHEMA AS table_schema, TABLE_NAME AS table_name, COLUMN_NAME AS column_name, "
                    "ORDINAL_POSITION AS ordinal_position, DATA_TYPE AS data_type, COLUMN_TYPE AS column_type, "
                    "COLUMN_KEY AS column_key, IS_NULLABLE AS is_nullable, EXTRA AS extra "
                    "FROM information_schema.COLUMNS")
        # A server's own CREATE TABLE text cannot be queried; exports derive it from these two.
        return cls(tables, columns, None)


def base_tables(tables: DataFrame) -> DataFrame:
    return tables.where(F.col("table_type") == BASE_TABLE)


def _not_excluded(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for schema, table in EXCLUDED_TABLES:
        cond = cond & ~((F.col("table_schema") == schema) & (F.col("table_name") == table))
    return df.where(cond)


def select_all_databases(tables: DataFrame) -> DataFrame:
    """Every base table, minus performance_schema and the server log tables."""
    kept = _not_excluded(base_tables(tables)).where(~F.col("table_schema").isin(EXCLUDED_SCHEMAS))
    return kept.select(*NAME_COLS).distinct()


def split_list(text: str) -> list[str]:
    """Split a comma-separated parameter without trimming anything."""
    return text.split(",") if text else []


def select_databases(tables: DataFrame, databases: str | list[str]) -> DataFrame:
    """Base tables of the named schemas (exact names), log tables excluded."""
    names = split_list(databases) if isinstance(databases, str) else list(databases)
    kept = _not_excluded(base_tables(tables)).where(F.col("table_schema").isin(names))
    return kept.select(*NAME_COLS).distinct()


def parse_table_list(text: str | list[str]) -> list[tuple[str, str]]:
    """``schema.table`` elements split at their first dot, repeats once.

    An element without a dot, or with an empty side, is an error.
    """
    items = split_list(text) if isinstance(text, str) else list(text)
    out: list[tuple[str, str]] = []
    for item in items:
        schema, dot, table = item.partition(".")
        if not dot or not schema or not table:
            raise ValueError(f"not a schema.table name: {item!r}")
        if (schema, table) not in out:
            out.append((schema, table))
    return out


def select_table_names(tables: DataFrame, names: str | list[str]) -> DataFrame:
    """``(table_schema, table_name, found)`` for each distinct listed name."""
    spark = tables.sparkSession
    pairs = parse_table_list(names)
    listed = local_frame(spark, pairs, "table_schema string, table_name string")
    present = base_tables(tables).select(*NAME_COLS).distinct().withColumn("found", F.lit(True))
    return listed.join(present, on=NAME_COLS, how="left").select(
        *NAME_COLS, F.coalesce(F.col("found"), F.lit(False)).alias("found"))


def select_tables(tables: DataFrame, databases: str | list[str] | None = None,
                  names: str | list[str] | None = None, all_databases: bool = False,
                  require_found: bool = False) -> DataFrame:
    """The export's table set: all databases (which overrides the rest), or
    the union of listed databases and listed base tables, each once.

    With ``require_found`` a listed name that is no base table fails.
    """
    if all_databases:
        return select_all_databases(tables)
    spark = tables.sparkSession
    out = local_frame(spark, [], "table_schema string, table_name string")
    if databases:
        out = out.unionByName(select_databases(tables, databases))
    if names:
        listed = select_table_names(tables, names)
        if require_found:
            missing = [f"{r.table_schema}.{r.table_name}" for r in listed.where(~F.col("found")).collect()]
            if missing:
                raise ValueError(f"listed tables not found as base tables: {', '.join(missing)}")
        out = out.unionByName(listed.where(F.col("found")).select(*NAME_COLS))
    return out.distinct()


def quote_identifiers(tables: DataFrame) -> DataFrame:
    """Quoted schema, table and full names for every catalog row."""
    qs, qt = quote_identifier_col(F.col("table_schema")), quote_identifier_col(F.col("table_name"))
    return tables.select(*NAME_COLS, qs.alias("quoted_schema"), qt.alias("quoted_table"),
                         F.concat(qs, F.lit("."), qt).alias("full_name"))


def _is_candidate() -> Column:
    return F.lower(F.col("data_type")).isin(SPLIT_KEY_TYPES)


def split_keys(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Each base table's split key: the single-column primary key of a
    candidate type, else the first unique candidate by ordinal position,
    else none. ``(table_schema, table_name, split_key, split_type, role)``."""
    base = base_tables(tables).select(*NAME_COLS).distinct()
    cols = columns.join(base, on=NAME_COLS, how="left_semi")
    per_table = cols.groupBy(*NAME_COLS).agg(
        F.count_if(F.col("column_key") == "PRI").alias("n_pri"),
        F.max(F.when((F.col("column_key") == "PRI") & _is_candidate(),
                     F.struct("column_name", "data_type"))).alias("pri"),
        F.min_by(F.struct("column_name", "data_type"),
                 F.when((F.col("column_key") == "UNI") & _is_candidate(), F.col("ordinal_position"))).alias("uni"),
    )
    use_pri = (F.col("n_pri") == 1) & F.col("pri").isNotNull()
    chosen = F.when(use_pri, F.col("pri")).otherwise(F.col("uni"))
    keyed = per_table.select(*NAME_COLS, chosen["column_name"].alias("split_key"),
                             chosen["data_type"].alias("split_type"),
                             F.when(use_pri, F.lit("PRI")).when(F.col("uni").isNotNull(), F.lit("UNI")).alias("role"))
    return base.join(keyed, on=NAME_COLS, how="left").select(*NAME_COLS, "split_key", "split_type", "role")


def key_candidates(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """PRI and UNI columns of a candidate type, composite-key members included,
    with ``chosen`` marking the split key."""
    base = base_tables(tables).select(*NAME_COLS).distinct()
    keys = split_keys(tables, columns).select(*NAME_COLS, "split_key")
    cand = (columns.join(base, on=NAME_COLS, how="left_semi")
            .where(F.col("column_key").isin("PRI", "UNI") & _is_candidate()))
    return (cand.join(keys, on=NAME_COLS, how="left")
            .select(*NAME_COLS, "column_name", "ordinal_position", F.col("column_key").alias("role"),
                    F.coalesce(F.col("column_name") == F.col("split_key"), F.lit(False)).alias("chosen")))


def spark_type_of(column_type: Column) -> Column:
    """Spark type name for a MySQL ``column_type`` (case-insensitive)."""
    t = F.lower(F.trim(column_type))
    unsigned = t.contains("unsigned")

    def starts(word: str) -> Column:
        return F.regexp_like(t, F.lit(rf"^{word}(\(|\s|$)"))

    dec = F.regexp_extract(t, r"^(?:decimal|numeric|dec|fixed)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", 1)
    dec_s = F.regexp_extract(t, r"^(?:decimal|numeric|dec|fixed)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)", 2)
    decimal_name = F.concat(F.lit("decimal("), F.when(dec == "", F.lit("10")).otherwise(dec), F.lit(","),
                            F.when(dec_s == "", F.lit("0")).otherwise(dec_s), F.lit(")"))
    text_kinds = ["char", "varchar", "tinytext", "text", "mediumtext", "longtext", "enum", "set", "json", "time"]
    binary_kinds = ["binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob", "geometry", "point",
                    "linestring", "polygon", "multipoint", "multilinestring", "multipolygon",
                    "geometrycollection", "geomcollection", "bit"]
    expr = F.when(F.regexp_like(t, F.lit(r"^tinyint\s*\(\s*1\s*\)")), F.lit("boolean"))
    expr = expr.when(starts("tinyint"), F.when(unsigned, F.lit("short")).otherwise(F.lit("byte")))
    expr = expr.when(starts("smallint"), F.when(unsigned, F.lit("int")).otherwise(F.lit("short")))
    expr = expr.when(starts("mediumint"), F.lit("int"))
    expr = expr.when(starts("int") | starts("integer"), F.when(unsigned, F.lit("long")).otherwise(F.lit("int")))
    expr = expr.when(starts("bigint"), F.when(unsigned, F.lit("decimal(20,0)")).otherwise(F.lit("long")))
    expr = expr.when(starts("decimal") | starts("numeric") | starts("dec") | starts("fixed"), decimal_name)
    expr = expr.when(starts("float"), F.lit("float"))
    expr = expr.when(starts("double") | starts("real"), F.lit("double"))
    expr = expr.when(starts("year"), F.lit("short"))
    expr = expr.when(starts("date"), F.lit("date"))
    expr = expr.when(starts("datetime"), F.lit("timestamp_ntz"))
    expr = expr.when(starts("timestamp"), F.lit("timestamp"))
    for kind in text_kinds:
        expr = expr.when(starts(kind), F.lit("string"))
    for kind in binary_kinds:
        expr = expr.when(starts(kind), F.lit("binary"))
    return expr


def spark_types(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Spark type and nullability of every column of every base table."""
    base = base_tables(tables).select(*NAME_COLS).distinct()
    return columns.join(base, on=NAME_COLS, how="left_semi").select(
        *NAME_COLS, "column_name", F.col("ordinal_position").cast("int"),
        spark_type_of(F.col("column_type")).alias("spark_type"),
        (F.col("is_nullable") == "YES").alias("nullable"))


def stats_from_catalog(tables: DataFrame, chunk_size: int = 1000) -> DataFrame:
    """The server's size estimates per base table, copied, with the chunk
    estimate derived from the row estimate."""
    return base_tables(tables).select(
        *NAME_COLS, "engine", F.col("table_rows").cast("long").alias("est_rows"),
        F.col("data_length").cast("long").alias("est_data_bytes"),
        F.col("index_length").cast("long").alias("est_index_bytes"),
        estimated_chunks(F.col("table_rows"), chunk_size).alias("est_chunks"))


_SIMPLE_TYPES = {"boolean": T.BooleanType(), "byte": T.ByteType(), "short": T.ShortType(), "int": T.IntegerType(),
                 "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(), "date": T.DateType(),
                 "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(), "string": T.StringType(),
                 "binary": T.BinaryType()}


def spark_type_from_name(name: str) -> T.DataType:
    """The Spark type for a name ``spark_type_of`` produces."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name or "")
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unknown type name {name!r}")


def table_schema_from_catalog(tables: DataFrame, columns: DataFrame, schema: str, table: str) -> T.StructType:
    """The Spark schema a reader of the table's dump must declare."""
    rows = (spark_types(tables, columns)
            .where((F.col("table_schema") == schema) & (F.col("table_name") == table))
            .orderBy("ordinal_position").collect())
    return T.StructType([T.StructField(r.column_name, spark_type_from_name(r.spark_type), bool(r.nullable))
                         for r in rows])
