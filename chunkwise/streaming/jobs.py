"""Streaming jobs over ``<data_dir>/<table>.parquet``, run to completion.

Each job starts a query with the ``availableNow`` trigger, waits for it and
reads the result back from what the query wrote, so the result covers every
file the stream saw. Checkpoints and outputs go to a fresh folder under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.sources.dumpfiles import read_dump_tuples
from chunkwise.storage import HadoopFS, glob_escape, new_scratch_dir
from chunkwise.streaming.dump import (
    chunk_count_columns,
    dump_stream,
    latest_counts,
    parquet_stream,
    record_counts,
    running_chunk_counts,
    stream_files,
)

#: Files of a table's folder that one micro-batch reads, at most.
FILES_PER_BATCH = 100


def _table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table that is one Parquet file, or a folder of them, as a stream."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if HadoopFS(spark).is_dir(path):
        return parquet_stream(spark, glob_escape(path), schema, files_per_batch=FILES_PER_BATCH)
    return parquet_stream(spark, data_dir, schema, pattern=f"{table}.parquet", files_per_batch=1)


def streamed_tuples(spark: SparkSession, stream: DataFrame, table: str, work: str,
                    rows_per_statement: int = 1000) -> DataFrame:
    """Run ``dump_stream`` to completion and return every written tuple."""
    query = dump_stream(spark, stream, table, f"{work}/files", f"{work}/checkpoint", rows_per_statement)
    query.awaitTermination()
    tuples = read_dump_tuples(spark, stream_files(spark, f"{work}/files"))
    return tuples.select(F.col("tuple_sql").cast("string").alias("tuple_sql"))


def payment_stream_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream")
    tuples = streamed_tuples(spark, _table_stream(spark, data_dir, "payment"), "payment", work)
    key = F.regexp_extract("tuple_sql", r"^\(([^,]+),", 1).cast("long")
    return tuples.select(key.alias("payment_id"), "tuple_sql")


def audit_stream_multiplicities(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream")
    tuples = streamed_tuples(spark, _table_stream(spark, data_dir, "audit_trail"), "audit_trail", work)
    return tuples.groupBy("tuple_sql").agg(F.count(F.lit(1)).alias("multiplicity"))


def live_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream")
    counts = running_chunk_counts({"payment": (_table_stream(spark, data_dir, "payment"), "payment_id"),
                                   "rental": (_table_stream(spark, data_dir, "rental"), "rental_id")})
    query = record_counts(spark, counts, f"{work}/counts", f"{work}/checkpoint")
    query.awaitTermination()
    return chunk_count_columns(latest_counts(spark, f"{work}/counts"), 1000)
