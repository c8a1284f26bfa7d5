"""Dump tables that grow, read as streams of Parquet files.

Each micro-batch is rendered and written as its own set of SQL files, in
bounded INSERT statements. A batch is written to a staging folder and moved
under ``<dest>/batch=<id>`` only when complete; a batch replayed after a
restart finds its folder in place and is skipped. Together with the file
source's checkpoint, every row lands in exactly one statement across
restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.literals import with_tuple_sql
from chunkwise.operators.statements import insert_prefix
from chunkwise.sinks.sqlfiles import SESSION_PREAMBLE
from chunkwise.storage import HadoopFS, glob_escape, new_scratch_dir

_LOW_BITS = 33


def parquet_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Files of ``folder`` (optionally those matching ``pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(folder)


def batch_statement_lines(batch: DataFrame, table: str, rows_per_statement: int, batch_id: int) -> DataFrame:
    """One text line per row; statements of at most ``rows_per_statement``
    rows never cross an input partition, so no shuffle is needed."""
    if rows_per_statement < 1:
        raise ValueError("rows_per_statement must be at least 1 for streams")
    r = int(rows_per_statement)
    rendered = with_tuple_sql(batch.withColumn("_mid", F.monotonically_increasing_id()),
                              columns=batch.columns).select("_mid", "tuple_sql")
    pid = F.shiftright(F.col("_mid"), _LOW_BITS)
    sizes = rendered.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS)
    # one row per input partition of the batch
    laid = rendered.withColumn("_pid", pid).join(F.broadcast(sizes), on="_pid", how="left").withColumn("_local", local)
    first = (F.col("_local") % r) == 0
    last = ((F.col("_local") % r) == r - 1) | (F.col("_local") == F.col("_n") - 1)
    opening = F.concat(
        F.when(F.col("_local") == 0, F.lit(SESSION_PREAMBLE + f"-- Stream batch {batch_id}\n")).otherwise(F.lit("\n")),
        F.lit(insert_prefix(table)))
    value = F.concat(F.when(first, opening).otherwise(F.lit("")), F.col("tuple_sql"),
                     F.when(last, F.lit(";")).otherwise(F.lit(",")))
    return laid.select(value.alias("value"))


def claim_destination(spark: SparkSession, dest: str, checkpoint: str) -> None:
    """Tie a destination to one checkpoint, which numbers its batches.

    A batch whose folder exists counts as written. Another checkpoint numbers
    its batches from 0 again, so it would take the old ones for its own and skip
    rows; such a destination is refused.
    """
    fs = HadoopFS(spark)

    def owner(folder: str) -> str | None:
        path = f"{folder.rstrip('/')}/dump-id.txt"
        return spark.read.text(glob_escape(path)).first()[0] if fs.exists(path) else None

    known, holder = owner(checkpoint), owner(dest)
    used = holder is not None or any("batch" in d.rsplit("/", 1)[-1] for d in fs.list_dirs(dest))
    if used and known != holder:
        raise FileExistsError(f"{dest} holds batches of another checkpoint; name a new folder")
    name = known or uuid.uuid4().hex
    for folder, has in ((checkpoint, known), (dest, holder)):
        if has is None:
            fs.write_text(f"{folder.rstrip('/')}/dump-id.txt", name, new_scratch_dir(spark, "claim"))


def dump_stream(spark: SparkSession, stream: DataFrame, table: str, dest: str, checkpoint: str,
                rows_per_statement: int = 1000, available_now: bool = True, work_dir: str | None = None):
    """Start a query appending each micro-batch to ``dest`` as SQL files.

    A restart from the same checkpoint goes on where the last run stopped. A
    new checkpoint needs a new ``dest``. Returns the ``StreamingQuery``; with ``available_now`` it processes what
    is there and stops (call ``awaitTermination``).
    """
    fs = HadoopFS(spark)
    fs.mkdirs(dest)
    claim_destination(spark, dest, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        final = f"{dest.rstrip('/')}/batch={batch_id}"
        if fs.exists(final):
            return
        staging = new_scratch_dir(spark, "stream-batch", work_dir)
        if not fs.same_filesystem(staging, dest):
            staging = new_scratch_dir(spark, "stream-batch", dest)
        batch_statement_lines(batch, table, rows_per_statement, batch_id).write.option("compression", "none").text(staging)
        fs.rename(staging, final)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_files(spark: SparkSession, dest: str) -> list[str]:
    """The SQL files of all completed batches."""
    fs = HadoopFS(spark)
    out = []
    for d in fs.list_dirs(dest):
        if d.rsplit("/", 1)[-1].startswith("batch="):
            out += [p for p, _ in fs.list_files(d) if p.rsplit("/", 1)[-1].startswith("part-")]
    return out


def running_chunk_counts(streams: dict[str, tuple[DataFrame, str]], chunk_size: int = 1000) -> DataFrame:
    """Streaming aggregate of rows and non-null keys per table; the chunk
    count follows the dump's rule and late or out-of-order rows count like
    any other."""
    parts = [df.select(F.lit(name).alias("table_name"), F.col(key).cast("long").alias("_key"))
             for name, (df, key) in streams.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"), F.count("_key").alias("n_keys"))


def chunk_count_columns(counts: DataFrame, chunk_size: int = 1000) -> DataFrame:
    from chunkwise.operators.chunks import n_chunks_formula

    return counts.select("table_name", F.col("n_rows").cast("long"),
                         n_chunks_formula(F.col("n_keys"), F.col("n_rows") - F.col("n_keys"), chunk_size).alias("n_chunks"))


def record_counts(spark: SparkSession, counts: DataFrame, dest: str, checkpoint: str, available_now: bool = True):
    """Write each micro-batch's running totals to a folder of its own under
    ``dest``; the latest one holds the current counts. A batch that is replayed
    after a stop is written once."""
    fs = HadoopFS(spark)
    fs.mkdirs(dest)
    claim_destination(spark, dest, checkpoint)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        final = f"{dest.rstrip('/')}/batch_id={batch_id}"
        # A replayed batch is computed too, as it carries the state of the counts.
        staging = new_scratch_dir(spark, "counts", dest)
        batch.write.parquet(staging)
        if fs.exists(final):
            fs.delete_own_dir(staging)
        else:
            fs.rename(staging, final)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_counts(spark: SparkSession, dest: str) -> DataFrame:
    batches = [d for d in HadoopFS(spark).list_dirs(dest) if d.rsplit("/", 1)[-1].startswith("batch_id=")]
    return spark.read.parquet(glob_escape(max(batches, key=lambda d: int(d.rsplit("=", 1)[-1]))))
