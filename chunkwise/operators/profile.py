"""Measurements over whole tables: key profiles, sizes and unwritable values."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.local import local_frame
from chunkwise.functions.literals import col_ref, with_tuple_sql
from chunkwise.operators.chunks import estimated_chunks


def profile_keys(df: DataFrame, table: str, candidates: list[tuple[str, str, bool]]) -> DataFrame:
    """Measure candidate key columns of one table in a single aggregation.

    ``candidates`` holds ``(column, role, chosen)``. Returns one row per
    candidate: ``table_name, column_name, role, n_rows, n_null, n_distinct,
    is_unique, chosen``.
    """
    spark = df.sparkSession
    schema = "table_name string, column_name string, role string, n_rows long, n_null long, " \
             "n_distinct long, is_unique boolean, chosen boolean"
    if not candidates:
        return local_frame(spark, [], schema)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (name, _, _) in enumerate(candidates):
        aggs += [F.count_if(col_ref(name).isNull()).alias(f"nn{i}"),
                 F.count_distinct(col_ref(name)).alias(f"nd{i}")]
    measured = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.lit(role).alias("role"),
                 F.col(f"nn{i}").cast("long").alias("n_null"), F.col(f"nd{i}").cast("long").alias("n_distinct"),
                 F.lit(chosen).alias("chosen"))
        for i, (name, role, chosen) in enumerate(candidates)])
    out = measured.select(F.col("n_rows").cast("long"), F.explode(rows).alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "c.role", "n_rows", "c.n_null", "c.n_distinct",
        (F.col("c.n_distinct") == F.col("n_rows") - F.col("c.n_null")).alias("is_unique"), "c.chosen")
    return out


def approx_distinct_keys(df: DataFrame, table: str, columns: list[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column."""
    spark = df.sparkSession
    if not columns:
        return local_frame(spark, [], "table_name string, column_name string, n_rows long, approx_distinct double")
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.approx_count_distinct(col_ref(c), rsd).alias(f"a{i}") for i, c in enumerate(columns)]
    measured = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").cast("double").alias("approx_distinct"))
                     for i, c in enumerate(columns)])
    return measured.select(F.col("n_rows").cast("long"), F.explode(rows).alias("c")).select(
        F.lit(table).alias("table_name"), "c.column_name", "n_rows", "c.approx_distinct")


def table_stats(df: DataFrame, table: str, chunk_size: int = 1000) -> DataFrame:
    """Rows, rendered tuple bytes and the planning chunk estimate of a table."""
    rendered = with_tuple_sql(df)
    return rendered.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.octet_length("tuple_sql")), F.lit(0)).alias("data_bytes"),
    ).select(F.lit(table).alias("table_name"), F.col("n_rows").cast("long"), F.col("data_bytes").cast("long"),
             estimated_chunks(F.col("n_rows"), chunk_size).alias("est_chunks"))


def approx_dump_size(df: DataFrame, table: str, sample_rows: int = 200_000, seed: int = 7) -> DataFrame:
    """Estimated tuple bytes from a Bernoulli sample of about ``sample_rows``
    rows, scaled by the exact row count; exact when the table is smaller."""
    n = df.count()
    fraction = 1.0 if n <= sample_rows else sample_rows / n
    sample = df if fraction >= 1.0 else df.sample(withReplacement=False, fraction=fraction, seed=seed)
    rendered = with_tuple_sql(sample)
    agg = rendered.agg(F.count(F.lit(1)).alias("k"), F.sum(F.octet_length("tuple_sql")).alias("b"))
    est = F.when(F.col("k") > 0, F.col("b") / F.col("k") * F.lit(n)).otherwise(F.lit(0.0))
    return agg.select(F.lit(table).alias("table_name"), F.lit(n).cast("long").alias("n_rows"),
                      est.cast("double").alias("est_bytes"))


def _float_findings(col, dtype):
    """Array of reasons ('nan', '+infinity', '-infinity') for one value."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        reason = (F.when(F.isnan(col), F.lit("nan"))
                  .when(col == F.lit(float("inf")), F.lit("+infinity"))
                  .when(col == F.lit(float("-inf")), F.lit("-infinity")))
        return F.when(reason.isNotNull(), F.array(reason)).otherwise(F.array().cast("array<string>"))
    if isinstance(dtype, T.ArrayType):
        inner = _float_findings(F.lit(None).cast(dtype.elementType), dtype.elementType)
        if inner is None:
            return None
        return F.coalesce(F.flatten(F.transform(col, lambda x: _float_findings(x, dtype.elementType))),
                          F.array().cast("array<string>"))
    return None


def _named(column: str) -> Callable[[Column], Column]:
    """Pair a reason with its column; a lambda's second argument would be the position."""
    return lambda reason: F.struct(F.lit(column).alias("column_name"), reason.alias("reason"))


def find_unrenderable_values(df: DataFrame, table: str, split_key: str | None) -> DataFrame:
    """One row per NaN or infinite value (array elements included):
    ``table_name, key_value, column_name, reason``."""
    parts = []
    for field in df.schema.fields:
        found = _float_findings(col_ref(field.name), field.dataType)
        if found is not None:
            parts.append(F.transform(found, _named(field.name)))
    spark = df.sparkSession
    schema = "table_name string, key_value string, column_name string, reason string"
    if not parts:
        return local_frame(spark, [], schema)
    key = col_ref(split_key).cast("string") if split_key else F.lit(None).cast("string")
    return (df.select(key.alias("key_value"), F.explode(F.flatten(F.array(*parts))).alias("f"))
            .select(F.lit(table).alias("table_name"), "key_value", "f.column_name", "f.reason"))


#: Size of a key sketch; cut points are then off by about 0.2 % of the rows.
SKETCH_SIZE = 2000


def sketch_keys(keys: DataFrame, names: list[str]) -> DataFrame:
    """``names``, n_rows, n_null, min_key, max_key and ``sketch`` for each group of ``keys``, in one pass.

    ``keys`` has a row for every row of every table and candidate column, with
    the value as a 64-bit integer in ``key``. Sketches are small, however large
    a table is, and those of several days or servers can be merged with
    ``kll_merge_agg_bigint``.
    """
    return keys.groupBy(*names).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("key").isNull()).alias("n_null"), F.min("key").alias("min_key"),
        F.max("key").alias("max_key"), F.kll_sketch_agg_bigint("key", SKETCH_SIZE).alias("sketch"))


def cut_points(sketch: Column, n_keys: Column, n_parts: int) -> Column:
    """The ``n_parts - 1`` keys that cut a sketched column into about equal parts; none for a column without keys."""
    shares = F.lit([i / n_parts for i in range(1, n_parts)])
    return F.when(n_keys > 0, F.kll_sketch_get_quantile_bigint(sketch, shares)).otherwise(F.array().cast("array<bigint>"))
