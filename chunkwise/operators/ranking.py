"""Exact global rank of a unique key without moving the table into one task.

``Window.orderBy(key)`` alone sends every row to a single partition. Instead:

1. take equal-depth cut points of the key with ``approxQuantile`` (a
   distributed summary; only the cut points reach the driver, and their
   number is bounded by ``max_buckets``),
2. label each row with its bucket through ``Bucketizer``, a binary search on
   the JVM,
3. count rows per bucket (partial aggregation, one small row per bucket) and
   turn the counts into running offsets, a table of at most ``max_buckets``
   rows that is broadcast,
4. rank inside each bucket with ``row_number`` over
   ``partitionBy(bucket).orderBy(key)`` and add the bucket's offset.

The bucket function is monotone in the key, so every key of bucket ``b`` is
smaller than every key of bucket ``b + 1`` and the rank is exact, whatever
the accuracy of the quantiles. Quantile accuracy only affects balance.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.literals import micros_to_ntz, ntz_to_micros
from chunkwise.storage import new_scratch_dir

# Keys per rank bucket (one window partition each) and the most buckets; a
# table above MAX_BUCKETS * ROWS_PER_BUCKET keys gets larger buckets.
ROWS_PER_BUCKET = 100_000
MAX_BUCKETS = 1_000_000
# Floor on the quantile sketch's relative error, which bounds its memory;
# coarser cut points only make buckets less even, never ranks wrong.
MIN_RELATIVE_ERROR = 1e-5


def key_order_value(col: Column, dtype: T.DataType) -> Column:
    """A long that orders like the key: the integer itself, or epoch micros."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return ntz_to_micros(col)
    if isinstance(dtype, T.DateType):
        return F.unix_date(col).cast("long")
    raise TypeError(f"split key must be an integer or timestamp column, not {dtype.simpleString()}")


def order_value_to_key(col: Column, dtype: T.DataType) -> Column:
    """Inverse of ``key_order_value`` for range bounds."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return col.cast("long")
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(col)
    if isinstance(dtype, T.TimestampNTZType):
        return micros_to_ntz(col)
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(col.cast("int"))
    raise TypeError(dtype.simpleString())


def bucket_splits(df: DataFrame, order_col: str, n_keys: int, rows_per_bucket: int | None = None,
                  max_buckets: int | None = None) -> list[float]:
    """Strictly increasing Bucketizer splits from -inf to +inf."""
    rows_per_bucket = rows_per_bucket or ROWS_PER_BUCKET
    max_buckets = max_buckets or MAX_BUCKETS
    n_buckets = max(1, min(max_buckets, math.ceil(n_keys / max(1, rows_per_bucket))))
    cuts: list[float] = []
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        rel_err = max(MIN_RELATIVE_ERROR, min(0.01, 0.25 / n_buckets))
        cuts = sorted(set(df.approxQuantile(order_col, probs, rel_err)))
    return [float("-inf")] + [float(c) for c in cuts] + [float("inf")]


def bucketize(df: DataFrame, input_col: str, splits: list[float], output_col: str) -> DataFrame:
    """Add ``output_col`` = index of the split interval holding ``input_col``."""
    if len(splits) < 3:
        return df.withColumn(output_col, F.lit(0).cast("long"))
    tmp = output_col + "__in"
    staged = df.withColumn(tmp, F.col(input_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=output_col, handleInvalid="keep").transform(staged)
    return out.withColumn(output_col, F.col(output_col).cast("long")).drop(tmp)


def _spread_nulls(order_col: str, bucket: Column) -> Column:
    """A key's bucket; rows without a key, which get no rank, stay apart by input partition instead of meeting in one task."""
    return F.when(F.col(order_col).isNotNull(), bucket).otherwise(-1 - F.spark_partition_id().cast("long"))


def with_exact_rank(df: DataFrame, order_col: str, rank_col: str = "_rank", *,
                    n_keys: int | None = None, rows_per_bucket: int | None = None,
                    max_buckets: int | None = None) -> DataFrame:
    """Add the 0-based rank of ``order_col`` among non-null values.

    Rows with a null ``order_col`` get a null rank. Values must be unique for
    the rank to be deterministic.
    """
    if n_keys is None:
        n_keys = df.where(F.col(order_col).isNotNull()).count()
    splits = bucket_splits(df.where(F.col(order_col).isNotNull()), order_col, n_keys, rows_per_bucket, max_buckets)
    bucket = rank_col + "_bucket"
    if len(splits) == 2:
        # one bucket: at most ROWS_PER_BUCKET keys, ranked in one window
        spread = df.withColumn(bucket, _spread_nulls(order_col, F.lit(0).cast("long")))
        w1 = Window.partitionBy(bucket).orderBy(F.col(order_col))
        return spread.withColumn(rank_col, F.when(F.col(order_col).isNull(), F.lit(None).cast("long"))
                                 .otherwise(F.row_number().over(w1) - 1)).drop(bucket)
    labelled = bucketize(df, order_col, splits, bucket)
    labelled = labelled.withColumn(bucket, _spread_nulls(order_col, F.col(bucket)))
    # per-bucket counts and their running offsets: at most len(splits) rows,
    # computed on the cluster and broadcast
    counts = labelled.where(F.col(bucket) >= 0).groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(bucket, F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("long").alias("_offset"))
    w = Window.partitionBy(bucket).orderBy(F.col(order_col))
    ranked = (
        labelled.join(F.broadcast(offsets), on=bucket, how="left")
        .withColumn(rank_col, F.when(F.col(order_col).isNull(), F.lit(None).cast("long"))
                    .otherwise(F.col("_offset") + F.row_number().over(w) - 1))
        .drop(bucket, "_offset")
    )
    return ranked


def with_running_counts(df: DataFrame, groups: list[str], order: str, count: str | None = None) -> DataFrame:
    """Add ``_before``, the rows of the same group that come earlier, and ``_total``, all rows of the group.

    Rows are dealt by ranges of group and ``order``, so a large group is
    spread over many tasks; counts for each range are added up in a small
    table. ``count`` names a column that says how many rows a row stands for.
    The rows are written once to the shared scratch folder, so that a lost
    executor does not deal them anew.
    """
    spark, weight = df.sparkSession, F.lit(1) if count is None else F.col(count)
    folder = new_scratch_dir(spark, "ranges")
    df.repartitionByRange(*groups, order).withColumn("_part", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("")).alias(f"_g{i}") for i, g in enumerate(groups)]
    names = [f"_g{i}" for i in range(len(groups))]
    earlier = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(*keys, "_part").agg(F.sum(weight).alias("_n")).select(
        *names, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_n").over(Window.partitionBy(*names)).alias("_total"))
    inside = Window.partitionBy(*names, "_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.select("*", *keys).join(parts, [*names, "_part"])
    before = F.col("_earlier") + F.coalesce(F.sum(weight).over(inside), F.lit(0))
    return joined.withColumn("_before", before.cast("long")).withColumn("_total", F.col("_total").cast("long")).drop(*names, "_part", "_earlier")
