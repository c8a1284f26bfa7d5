"""Plan how a table is read in parallel: conditions on its key that together fetch each row once.

A server reads fastest when several connections each fetch a range of the key.
Equal steps of key values would be uneven, as keys have gaps. Here each slice
holds about the same number of rows. Equal keys stay in one slice, so every row
fulfils exactly one condition, also where the key is not unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chunkwise.functions.identifiers import quote_identifier_col
from chunkwise.functions.literals import micros_to_ntz
from chunkwise.operators.ranking import key_order_value, with_running_counts

TABLE = ["table_schema", "table_name"]
#: Slice of the rows whose key is null.
NULL_SLICE = -1


def table_keys(df: DataFrame, schema: str, table: str, split_key: str | None) -> DataFrame:
    """The split key of every row, in the form that ``read_conditions`` takes."""
    is_time = split_key is not None and df.schema[split_key].dataType.typeName().startswith("timestamp")
    key = F.lit(None) if split_key is None else key_order_value(F.col(quoted(split_key)), df.schema[split_key].dataType)
    return df.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"), F.lit(split_key).cast("string").alias("split_key"),
                     F.lit(is_time).alias("is_time"), key.cast("long").alias("key"))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(key: Column) -> Column:
    """A key's order value as SQL text: digits, or a time in UTC."""
    time = F.concat(F.lit("'"), F.date_format(micros_to_ntz(key), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))
    return F.when(F.col("is_time"), time).otherwise(key.cast("string"))


def read_conditions(keys: DataFrame, n_slices: int = 64) -> DataFrame:
    """``(table_schema, table_name, slice_id, predicate, n_rows)`` for all tables in ``keys`` at once.

    ``keys`` has a row (table_schema, table_name, split_key, is_time, key) for
    every row of every table, ``key`` as a 64-bit integer. A table without a
    split key gets one slice, whose condition is null. Rows with a null key
    form slice -1. Tables without rows get no slice.
    """
    if n_slices < 1:
        raise ValueError("n_slices must be at least 1")
    counted = keys.groupBy(*TABLE, "split_key", "is_time", "key").agg(F.count(F.lit(1)).alias("n"))
    ranked = with_running_counts(counted.where("key is not null"), TABLE, "key", "n")
    slices = ranked.groupBy(*TABLE, "split_key", "is_time", F.expr(f"cast(cast(_before as decimal(38,0)) * {n_slices} div _total as long)").alias("slice_id")).agg(
        F.min("key").alias("least"), F.max("key").alias("hi"), F.sum("n").alias("n_rows"))
    order = Window.partitionBy(*TABLE).orderBy("slice_id")
    lo = F.coalesce(F.lag("hi").over(order) + 1, F.least(F.lit(0), F.col("least")))
    bounds = slices.select("*", lo.alias("lo"), F.lead("slice_id").over(order).isNull().alias("last"))
    name = quote_identifier_col(F.col("split_key"))
    keyed = F.when(F.col("last"), F.concat(name, F.lit(" >= "), _literal(F.col("lo")))).otherwise(
        F.concat(name, F.lit(" BETWEEN "), _literal(F.col("lo")), F.lit(" AND "), _literal(F.col("hi"))))
    others = counted.where("key is null").select(
        *TABLE, F.when(F.col("split_key").isNull(), F.lit(0)).otherwise(F.lit(NULL_SLICE)).cast("long").alias("slice_id"),
        F.concat(name, F.lit(" IS NULL")).alias("predicate"), F.col("n").alias("n_rows"))
    return bounds.select(*TABLE, "slice_id", keyed.alias("predicate"), "n_rows").unionAll(others)
