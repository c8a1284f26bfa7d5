"""Streaming dumps: files arrive over time, the query restarts, rows land once."""

from __future__ import annotations

import os

import pytest
from chunkwise.streaming import jobs
from chunkwise.streaming.dump import (
    chunk_count_columns,
    latest_counts,
    parquet_stream,
    record_counts,
    running_chunk_counts,
)


def _write_part(spark, folder, rows, name):
    df = spark.createDataFrame(rows, "id long, amount double, note string")
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_running_counts_follow_the_chunk_rule(spark, scratch):
    source = f"{scratch}/source"
    _write_part(spark, source, [(i, 0.0, None) for i in range(2500)], "a")
    _write_part(spark, source, [(None, 0.0, None)], "b")
    schema = spark.createDataFrame([], "id long, amount double, note string").schema
    counts = running_chunk_counts({"t": (parquet_stream(spark, f"{source}/*", schema, files_per_batch=1), "id")})
    q = record_counts(spark, counts, f"{scratch}/counts", f"{scratch}/ck")
    q.awaitTermination()
    row = chunk_count_columns(latest_counts(spark, f"{scratch}/counts")).first()
    assert (row.table_name, row.n_rows, row.n_chunks) == ("t", 2501, 3 + 1)


def test_a_replayed_batch_of_counts_is_written_once(spark, scratch):
    source = f"{scratch}/source"
    _write_part(spark, source, [(i, 0.0, None) for i in range(5)], "a")
    schema = spark.createDataFrame([], "id long, amount double, note string").schema
    for _ in range(2):
        counts = running_chunk_counts({"t": (parquet_stream(spark, f"{source}/*", schema), "id")})
        record_counts(spark, counts, f"{scratch}/counts", f"{scratch}/ck").awaitTermination()
        # Without its note of finished batches, the next run replays the last one.
        commits = f"{scratch}/ck/commits".removeprefix("file:")
        for name in os.listdir(commits):
            os.remove(f"{commits}/{name}")
        assert [(r.table_name, r.n_rows) for r in latest_counts(spark, f"{scratch}/counts").collect()] == [("t", 5)]


def test_tables_in_folders_are_streamed_whole(spark, scratch):
    """A table may be one file or a folder of files."""
    spark.range(2500).selectExpr("id AS payment_id", "'x' AS note").repartition(3).write.parquet(f"{scratch}/payment.parquet")
    spark.range(10).selectExpr("id AS rental_id").coalesce(1).write.parquet(f"{scratch}/one")
    folder = scratch.removeprefix("file:")
    name = next(n for n in os.listdir(f"{folder}/one") if n.startswith("part-"))
    os.rename(f"{folder}/one/{name}", f"{folder}/rental.parquet")
    got = {(r.table_name, r.n_rows, r.n_chunks) for r in jobs.live_chunk_counts(spark, scratch).collect()}
    assert got == {("payment", 2500, 3), ("rental", 10, 1)}
    assert jobs.payment_stream_tuples(spark, scratch).count() == 2500
