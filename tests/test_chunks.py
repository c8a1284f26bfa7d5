"""Chunking against a brute-force model of the range walk."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

import chunkwise.operators.ranking as ranking
from chunkwise.operators.chunks import (
    approx_chunk_ranges,
    assign_chunks,
    assign_chunks_by_ranges,
    chunk_counts,
    chunk_ranges,
    merge_ranges_to_predicates,
)


def model_ranges(keys: list[int | None], n: int) -> list[tuple]:
    """(chunk_id, lo, hi, kind, n_rows) by walking the sorted keys."""
    real = sorted(k for k in keys if k is not None)
    out = []
    by_chunk: dict[int, list[int]] = {}
    for r, k in enumerate(real):
        by_chunk.setdefault(max(r - 1, 0) // n, []).append(k)
    prev_hi = None
    for c in sorted(by_chunk):
        rank_hi = (c + 1) * n
        hi = real[rank_hi] if rank_hi < len(real) else None
        lo = min(0, real[0]) if c == 0 else prev_hi + 1
        out.append((c, lo, hi, "bounded" if hi is not None else "tail", len(by_chunk[c])))
        prev_hi = hi
    nulls = sum(1 for k in keys if k is None)
    if nulls:
        out.append((-1, None, None, "null", nulls))
    return sorted(out, key=lambda t: t[0])


def model_labels(keys: list[int | None], n: int) -> dict:
    real = sorted(k for k in keys if k is not None)
    return {k: max(r - 1, 0) // n for r, k in enumerate(real)}


def _frame(spark, keys):
    return spark.createDataFrame([(k, f"v{i}") for i, k in enumerate(keys)], "k long, v string")


@pytest.mark.parametrize("keys,expected", [
    ([], []),
    ([7], [(0, 0, None)]),
    ([1, 2, 3], [(0, 0, None)]),
    ([1, 2, 3, 4], [(0, 0, 4)]),
    ([1, 2, 3, 4, 5], [(0, 0, 4), (1, 5, None)]),
    (list(range(1, 11)), [(0, 0, 4), (1, 5, 7), (2, 8, 10)]),
    ([2, 5, 9, 10, 40, 41, 77, 100], [(0, 0, 10), (1, 11, 77), (2, 78, None)]),
    ([-5, -1, 0, 1, 2], [(0, -5, 1), (1, 2, None)]),
    ([None, 1, 2], [(-1, None, None), (0, 0, None)]),
])
def test_documented_range_cases(spark, keys, expected):
    got = [(r.chunk_id, r.lo, r.hi) for r in chunk_ranges(_frame(spark, keys), "k", 3).orderBy("chunk_id").collect()]
    assert got == expected


@pytest.mark.parametrize("bucket_rows", [1_000_000, 37])
def test_ranges_and_labels_match_the_walk(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", bucket_rows)
    rng = random.Random(5)
    keys = rng.sample(range(-300, 200_000), 2500) + [None] * 7
    rng.shuffle(keys)
    df = _frame(spark, keys).repartition(7)
    got = [tuple(r) for r in chunk_ranges(df, "k", 100).orderBy("chunk_id").collect()]
    assert got == model_ranges(keys, 100)
    labels = {r.k: r.chunk_id for r in assign_chunks(df, "k", 100).collect()}
    model = model_labels(keys, 100)
    assert {k: v for k, v in labels.items() if k is not None} == model
    assert labels[None] == -1


def test_labels_do_not_depend_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    keys = random.Random(2).sample(range(10_000), 900)
    base = _frame(spark, keys)
    a = sorted(tuple(r) for r in assign_chunks(base.coalesce(1), "k", 64).select("k", "chunk_id").collect())
    b = sorted(tuple(r) for r in assign_chunks(base.repartition(9), "k", 64).select("k", "chunk_id").collect())
    assert a == b


def test_rank_plan_moves_no_table_rows_to_one_partition(spark, monkeypatch):
    """Rows are ranked in windows partitioned by bucket; the only
    single-partition exchange carries the per-bucket counts."""
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 50)
    df = _frame(spark, list(range(1000)))
    plan = assign_chunks(df, "k", 100)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert len(singles) == 1
    assert "HashAggregate(keys=[_ck_r_bucket" in lines[singles[0] + 1]
    assert "Exchange hashpartitioning(_ck_r_bucket" in plan


def test_keyless_policy(spark):
    df = _frame(spark, [1, 1, 2])
    with pytest.raises(ValueError):
        assign_chunks(df, None, 10, keyless="error")
    with pytest.raises(ValueError):
        assign_chunks(df, None, 10, keyless="skip")
    assert {r.chunk_id for r in assign_chunks(df, None, 10, keyless="single-chunk").collect()} == {1}


def test_chunk_counts_formula(spark):
    keys = list(range(2001)) + [None, None]
    row = chunk_counts(_frame(spark, keys), "k", 1000).first()
    assert (row.n_rows, row.n_chunks) == (2003, 2 + 1)
    assert chunk_counts(_frame(spark, []), "k", 1000).first().n_chunks == 0
    assert chunk_counts(_frame(spark, [5, 5]), None, 1000).first().n_chunks == 1


@pytest.mark.parametrize("limit", [2_000_000, 3])
def test_given_ranges_label_later_rows(spark, limit):
    rng = random.Random(9)
    early = rng.sample(range(0, 50_000), 700)
    late = [k for k in rng.sample(range(-100, 90_000), 400) if k not in set(early)]
    ranges = chunk_ranges(_frame(spark, early), "k", 50)
    bounds = sorted((r.chunk_id, r.lo, r.hi) for r in ranges.collect())
    labelled = assign_chunks_by_ranges(_frame(spark, early + late), "k", ranges, lookup_limit=limit)
    got = {r.k: r.chunk_id for r in labelled.collect()}
    for k in early + late:
        want = next((c for c, lo, hi in bounds if k >= lo and (hi is None or k <= hi)), None)
        assert got.get(k) == want


def test_merged_predicates_cover_every_chunk(spark):
    keys = random.Random(4).sample(range(100_000), 5000)
    ranges = chunk_ranges(_frame(spark, keys), "k", 37)
    chunks = sorted(tuple(r) for r in ranges.collect())
    preds = sorted(tuple(r) for r in merge_ranges_to_predicates(ranges, 8).collect())
    n = len(chunks)
    assert len(preds) == 8
    for pred_id, first, last, lo, hi, n_rows in preds:
        members = [c for c in chunks if c[0] * 8 // n == pred_id]
        assert (first, last) == (members[0][0], members[-1][0])
        assert (lo, hi) == (members[0][1], members[-1][2])
        assert n_rows == sum(c[4] for c in members)


def test_approximate_ranges_are_balanced_and_exact_in_count(spark):
    keys = random.Random(8).sample(range(-1000, 5_000_000), 40_000)
    out = sorted(tuple(r) for r in approx_chunk_ranges(_frame(spark, keys), "k", 5000).collect())
    k = 8
    assert len(out) == k
    for i, (c, lo, hi, n_rows) in enumerate(out):
        assert n_rows == sum(1 for x in keys if x >= lo and (hi is None or x <= hi))
        assert 0.9 * 40_000 / k <= n_rows <= 1.1 * 40_000 / k
        if i:
            assert lo == out[i - 1][2] + 1
    assert out[0][1] == min(0, min(keys)) and out[-1][2] is None


def test_timestamp_keys_rank_by_microsecond(spark):
    df = spark.sql("SELECT timestamp_micros(id * 1000 + 7) AS ts FROM range(25)")
    got = sorted(tuple(r) for r in chunk_ranges(df, "ts", 10).select(
        "chunk_id", F.unix_micros("lo").alias("lo"), F.unix_micros("hi").alias("hi"), "n_rows").collect())
    assert got == [(0, 0, 10_007, 11), (1, 10_008, 20_007, 10), (2, 20_008, None, 4)]
    assert math.isfinite(got[0][1])


def test_approximate_ranges_count_exactly_beyond_the_digits_of_doubles(spark):
    keys = [2**60 + i for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys] + [(None,)] * 3, "k long").repartition(4)
    rows = approx_chunk_ranges(df, "k", 1000).collect()
    for r in rows:
        inside = 3 if r.chunk_id == -1 else sum(r.lo <= k and (r.hi is None or k <= r.hi) for k in keys)
        assert r.n_rows == inside
    assert sum(r.n_rows for r in rows) == 3003


def test_rows_without_a_key_do_not_meet_in_one_task(spark):
    df = spark.createDataFrame([(None,)] * 400 + [(i,) for i in range(10)], "k long").repartition(4)
    ranked = ranking.with_exact_rank(df, "k", "r").withColumn("task", F.spark_partition_id())
    assert ranked.where("k is null and r is not null").count() == 0
    assert ranked.where("k is null").select("task").distinct().count() > 1
