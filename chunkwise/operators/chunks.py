"""Chunking: cut a table into equal-depth key ranges and label rows.

Chunk rules, for ``n`` non-null split keys ranked ascending from 0 and chunk
size ``N``:

* a row of rank ``r`` belongs to chunk ``greatest(r - 1, 0) div N``, so the
  first chunk holds ``N + 1`` rows, the next ones ``N`` and the last the rest;
* rows whose key is null form one extra chunk, ``-1``;
* a table without split key is one chunk numbered ``1``;
* chunk ``0`` starts at ``least(0, smallest key)``, chunk ``c`` at the upper
  bound of chunk ``c - 1`` plus one; the upper bound of chunk ``c`` is the key
  at rank ``(c + 1) * N``, or open (null) when no such rank exists;
* the number of chunks is ``0`` for no keys and otherwise
  ``max(1, ceil((n - 1) / N))``, plus one when a key is null.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.local import local_frame
from chunkwise.functions.literals import col_ref
from chunkwise.functions.search import range_of
from chunkwise.operators.ranking import (
    key_order_value,
    order_value_to_key,
    with_exact_rank,
)
from chunkwise.spec import NULL_CHUNK_ID, SINGLE_CHUNK_ID, check_chunk_size, check_keyless_policy

# Buckets in which rows and ranges meet, at most; their starts are sent to the tasks.
RANGE_LOOKUP_LIMIT = 4096

RANGES_SCHEMA = "chunk_id long, lo long, hi long, kind string, n_rows long"


def n_chunks_formula(n_keys: Column, n_null: Column, chunk_size: int) -> Column:
    """Exact number of chunks from key counts, as a column expression."""
    keyed = F.when(n_keys == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(1), F.ceil((n_keys - 1) / F.lit(chunk_size)))
    )
    return (keyed + F.when(n_null > 0, F.lit(1)).otherwise(F.lit(0))).cast("long")


def table_facts(df: DataFrame, split_key: str | None) -> dict:
    """Row and key counts of a table in one aggregation."""
    if split_key is None:
        n = int(df.agg(F.count(F.lit(1))).first()[0])
        return {"n_rows": n, "n_keys": 0, "n_null": 0, "keyed": False}
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(col_ref(split_key)).alias("k")).first()
    n, k = int(row["n"]), int(row["k"])
    return {"n_rows": n, "n_keys": k, "n_null": n - k, "keyed": True}


def n_chunks_exact(n_keys: int, n_null: int, chunk_size: int) -> int:
    keyed = 0 if n_keys == 0 else max(1, math.ceil((n_keys - 1) / chunk_size))
    return keyed + (1 if n_null > 0 else 0)


def estimated_chunks(n_rows: Column, chunk_size: int) -> Column:
    """The planning estimate ``floor(rows / N) + 1`` (``0`` for no rows)."""
    return (
        F.when(n_rows.isNull(), F.lit(None))
        .when(n_rows == 0, F.lit(0))
        .otherwise(F.floor(n_rows / F.lit(chunk_size)) + 1)
        .cast("long")
    )


def chunk_counts(df: DataFrame, split_key: str | None, chunk_size: int = 1000,
                 keyless: str = "single-chunk") -> DataFrame:
    """One row ``(n_rows, n_chunks)`` for the table, without ranking anything.

    The dry run of an export: one partial and final aggregate per table.
    """
    check_chunk_size(chunk_size)
    if split_key is None:
        if check_keyless_policy(keyless) == "error":
            raise ValueError("table has no split key and the keyless policy is 'error'")
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            "n_rows", F.when(F.col("n_rows") > 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("n_chunks"))
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count(col_ref(split_key)).alias("n_keys"))
    return agg.select(
        F.col("n_rows").cast("long").alias("n_rows"),
        n_chunks_formula(F.col("n_keys"), F.col("n_rows") - F.col("n_keys"), chunk_size).alias("n_chunks"),
    )


def _chunk_of_rank(rank: str, chunk_size: int) -> Column:
    return F.expr(f"greatest({rank} - 1, 0) div {int(chunk_size)}")


def assign_chunks(df: DataFrame, split_key: str | None, chunk_size: int = 1000,
                  keyless: str = "error", out: str = "chunk_id", rank_col: str | None = None,
                  n_keys: int | None = None) -> DataFrame:
    """Label each row with its chunk id by the exact rank of its split key.

    Labels do not depend on the input's partitioning or row order. Without a
    split key the policy decides: 'error' fails, 'single-chunk' labels every
    row ``1``. ``rank_col`` keeps the 0-based rank under that name.
    """
    check_chunk_size(chunk_size)
    if split_key is None:
        if check_keyless_policy(keyless) == "error":
            raise ValueError("table has no split key and the keyless policy is 'error'")
        return df.withColumn(out, F.lit(SINGLE_CHUNK_ID).cast("long"))
    dtype = df.schema[split_key].dataType
    ranked = with_exact_rank(df.withColumn("_ck_k", key_order_value(col_ref(split_key), dtype)), "_ck_k", "_ck_r",
                             n_keys=n_keys)
    ranked = ranked.withColumn(out, F.when(F.col("_ck_r").isNull(), F.lit(NULL_CHUNK_ID).cast("long"))
                               .otherwise(_chunk_of_rank("_ck_r", chunk_size)).cast("long"))
    if rank_col:
        ranked = ranked.withColumnRenamed("_ck_r", rank_col)
    return ranked.drop("_ck_k", "_ck_r")


def chunk_ranges(df: DataFrame, split_key: str | None, chunk_size: int = 1000,
                 keyless: str = "single-chunk", n_keys: int | None = None) -> DataFrame:
    """``(chunk_id, lo, hi, kind, n_rows)`` for every chunk of the table.

    Only the key column is ranked and shuffled. ``lo``/``hi`` have the key's
    type (long for integers, the timestamp type for timestamp keys). ``kind``
    is ``bounded``, ``tail`` (open upper bound), ``null`` (chunk -1) or
    ``single`` (a keyless table).
    """
    check_chunk_size(chunk_size)
    if split_key is None:
        if check_keyless_policy(keyless) == "error":
            raise ValueError("table has no split key and the keyless policy is 'error'")
        counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
        return counted.where(F.col("n_rows") > 0).select(
            F.lit(SINGLE_CHUNK_ID).cast("long").alias("chunk_id"), F.lit(None).cast("long").alias("lo"),
            F.lit(None).cast("long").alias("hi"), F.lit("single").alias("kind"), F.col("n_rows").cast("long"))
    dtype = df.schema[split_key].dataType
    keys = df.select(key_order_value(col_ref(split_key), dtype).alias("_k"))
    ranked = with_exact_rank(keys, "_k", "_r", n_keys=n_keys)
    n = int(chunk_size)
    chunk = F.when(F.col("_r").isNull(), F.lit(NULL_CHUNK_ID).cast("long")).otherwise(_chunk_of_rank("_r", n))
    # The key at rank c*N (c >= 1) closes chunk c-1 and also sets the lower
    # bound of chunk c, so such rows are emitted a second time for chunk c.
    own = F.struct(chunk.alias("c"), F.lit(True).alias("m"), F.col("_k").alias("k"), F.col("_r").alias("r"))
    nxt = F.struct(F.expr(f"_r div {n}").alias("c"), F.lit(False).alias("m"), F.col("_k").alias("k"), F.col("_r").alias("r"))
    closes = F.col("_r").isNotNull() & (F.col("_r") > 0) & (F.col("_r") % n == 0)
    records = ranked.select(F.explode(F.when(closes, F.array(own, nxt)).otherwise(F.array(own))).alias("x")).select("x.*")
    per_chunk = records.groupBy("c").agg(
        F.count_if(F.col("m")).alias("n_rows"),
        F.max(F.when(F.col("m"), F.col("k"))).alias("max_k"),
        F.min(F.when(F.col("m"), F.col("k"))).alias("min_k"),
        F.max(F.when(F.col("m"), F.col("r"))).alias("max_r"),
        F.max(F.when(~F.col("m"), F.col("k"))).alias("prev_hi"),
    ).where(F.col("n_rows") > 0)
    c = F.col("c")
    hi = F.when((c >= 0) & (F.col("max_r") == (c + 1) * n), F.col("max_k"))
    lo = F.when(c == 0, F.least(F.lit(0).cast("long"), F.col("min_k"))).when(c > 0, F.col("prev_hi") + 1)
    out = per_chunk.select(
        c.cast("long").alias("chunk_id"),
        order_value_to_key(lo, dtype).alias("lo"),
        order_value_to_key(hi, dtype).alias("hi"),
        F.when(c == NULL_CHUNK_ID, F.lit("null")).when(hi.isNotNull(), F.lit("bounded")).otherwise(F.lit("tail")).alias("kind"),
        F.col("n_rows").cast("long"),
    )
    return out


def _ranges_in_order_values(ranges: DataFrame) -> tuple[DataFrame, T.DataType]:
    dtype = ranges.schema["lo"].dataType
    return ranges.select(
        "chunk_id", key_order_value(F.col("lo"), dtype).alias("lo"),
        key_order_value(F.col("hi"), dtype).alias("hi"), "kind"), dtype


def assign_chunks_by_ranges(df: DataFrame, split_key: str, ranges: DataFrame, out: str = "chunk_id",
                            lookup_limit: int = RANGE_LOOKUP_LIMIT, bounds: tuple[str, str] | None = None) -> DataFrame:
    """Label rows with the chunk whose ``[lo, hi]`` range holds their key.

    ``ranges`` are contiguous and ascending with consecutive chunk ids, as
    ``chunk_ranges`` gives them (possibly computed earlier, such as on a
    snapshot). Rows whose key lies in no range are dropped; null keys get
    chunk -1 when ``ranges`` has a null chunk. Every m-th range start, at most
    ``lookup_limit`` of them, begins a bucket; rows and ranges meet in a join
    on the bucket, and keys are compared as 64-bit integers. ``bounds`` names
    two more columns for the range's own lower and upper bound, as integers.
    """
    dtype = df.schema[split_key].dataType
    ov, _ = _ranges_in_order_values(ranges)
    bounded = ov.where(F.col("chunk_id") >= 0)
    stats = ov.agg(
        F.count_if(F.col("chunk_id") >= 0).alias("k"),
        F.min(F.when(F.col("chunk_id") >= 0, F.col("chunk_id"))).alias("first"),
        F.count_if(F.col("chunk_id") == NULL_CHUNK_ID).alias("has_null"),
    ).first()
    every = max(1, math.ceil(int(stats["k"]) / lookup_limit))
    starts = sorted(r["lo"] for r in bounded.where((F.col("chunk_id") - F.lit(stats["first"] or 0)) % every == 0).select("lo").collect())
    keyed = df.withColumn("_ak_k", key_order_value(col_ref(split_key), dtype))
    rows = keyed.where(F.col("_ak_k").isNotNull()).withColumn("_ak_b", range_of(F.col("_ak_k"), starts))
    held = bounded.select(F.col("chunk_id").cast("long").alias(out), F.col("lo").alias("_ak_lo"),
                          F.col("hi").alias("_ak_end"), F.coalesce("hi", F.lit(2**63 - 1)).alias("_ak_hi"), range_of(F.col("lo"), starts).alias("_ak_b"))
    held = held.withColumnRenamed("_ak_b", "_ak_rb")
    labelled = rows.join(held, on=[rows["_ak_b"] == held["_ak_rb"], rows["_ak_k"].between(held["_ak_lo"], held["_ak_hi"])])
    lower, upper = bounds or ("_ak_lo", "_ak_end")
    kept = [col_ref(out), *([F.col("_ak_lo").alias(lower), F.col("_ak_end").alias(upper)] if bounds else [])]
    labelled = labelled.select(*[col_ref(c) for c in df.columns if c != out], *kept)
    if int(stats["has_null"]):
        nulls = keyed.where(F.col("_ak_k").isNull()).withColumn(out, F.lit(NULL_CHUNK_ID).cast("long")).drop("_ak_k")
        labelled = labelled.unionByName(nulls, allowMissingColumns=True)
    return labelled


def merge_ranges_to_predicates(ranges: DataFrame, n_predicates: int = 64) -> DataFrame:
    """Merge adjacent chunk ranges into at most ``n_predicates`` read ranges.

    Chunk ``c`` of ``n`` joins group ``floor(c * P / n)``. Returns
    ``(pred_id, first_chunk, last_chunk, lo, hi, n_rows)``; the null chunk
    becomes ``pred_id -1``.
    """
    if n_predicates < 1:
        raise ValueError("n_predicates must be at least 1")
    n = ranges.where(F.col("chunk_id") >= 0).count()
    keyed = ranges.where(F.col("chunk_id") >= 0)
    grouped = keyed.withColumn("pred_id", F.expr(f"(chunk_id * {int(n_predicates)}) div {max(n, 1)}")).groupBy("pred_id").agg(
        F.min("chunk_id").alias("first_chunk"), F.max("chunk_id").alias("last_chunk"),
        F.min_by("lo", "chunk_id").alias("lo"), F.max_by("hi", "chunk_id").alias("hi"),
        F.sum("n_rows").alias("n_rows"))
    null_part = ranges.where(F.col("chunk_id") == NULL_CHUNK_ID).select(
        F.lit(NULL_CHUNK_ID).cast("long").alias("pred_id"), F.col("chunk_id").alias("first_chunk"),
        F.col("chunk_id").alias("last_chunk"), F.col("lo"), F.col("hi"), F.col("n_rows"))
    return grouped.select("pred_id", "first_chunk", "last_chunk", "lo", "hi", F.col("n_rows").cast("long")).unionByName(null_part)


def approx_chunk_ranges(df: DataFrame, split_key: str, target_rows: int = 50_000) -> DataFrame:
    """Contiguous key ranges of roughly ``target_rows`` rows, without a rank.

    ``k = max(1, round(n / target_rows))`` ranges cut at approximate
    quantiles (relative error small against ``1 / k``), with exact counts.
    Null keys form chunk -1.
    """
    if target_rows < 1:
        raise ValueError("target_rows must be at least 1")
    spark = df.sparkSession
    dtype = df.schema[split_key].dataType
    keys = df.select(key_order_value(col_ref(split_key), dtype).alias("_k"))
    st = keys.agg(F.count(F.lit(1)).alias("n"), F.count("_k").alias("nk"), F.min("_k").alias("mn")).first()
    n_keys, n_null = int(st["nk"]), int(st["n"]) - int(st["nk"])
    k = max(1, int(math.floor(n_keys / target_rows + 0.5)))
    cuts: list[int] = []
    if k > 1 and n_keys > 0:
        probs = [j / k for j in range(1, k)]
        q = keys.where(F.col("_k").isNotNull()).approxQuantile("_k", probs, min(0.001, 0.02 / k))
        cuts = sorted({int(math.floor(x)) for x in q})
    lo0 = min(0, int(st["mn"])) if st["mn"] is not None else 0
    bounds = []
    lo = lo0
    for i, cut in enumerate(cuts):
        bounds.append((i, lo, cut))
        lo = cut + 1
    bounds.append((len(cuts), lo, None))
    ranges = local_frame(spark, bounds, "chunk_id long, lo long, hi long")
    chunk = range_of(F.col("_k"), [cut + 1 for cut in cuts]).cast("long")
    counted = keys.where(F.col("_k").isNotNull()).groupBy(chunk.alias("chunk_id")).agg(F.count(F.lit(1)).alias("n_rows"))
    out = (ranges.join(counted, on="chunk_id", how="left")
           .select("chunk_id", order_value_to_key(F.col("lo"), dtype).alias("lo"),
                   order_value_to_key(F.col("hi"), dtype).alias("hi"),
                   F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")))
    if n_null:
        out = out.unionByName(local_frame(spark, [(NULL_CHUNK_ID, None, None, n_null)], out.schema))
    return out
