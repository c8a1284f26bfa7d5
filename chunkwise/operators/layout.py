"""Where each row sits in the dump: chunk, position in the chunk, statement.

Keyed rows take their position from the exact rank of the split key. Rows
with no order of their own (a keyless table, or the null-key chunk) are
numbered per input partition: ``monotonically_increasing_id`` holds the
partition index in its upper bits and the row's index within the partition
in its lower 33 bits, and a small table of per-partition counts turns that
into a dense position. The input must therefore be a deterministic scan,
such as the staging copy ``snapshot_tables`` writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.operators.chunks import assign_chunks, n_chunks_exact, table_facts
from chunkwise.operators.ranking import key_order_value
from chunkwise.spec import NULL_CHUNK_ID, check_chunk_size

_LOW_BITS = 33


def dense_positions(df: DataFrame) -> DataFrame:
    """``df`` with ``_pos``, a dense 0-based position.

    Per-partition counts (one row per input partition) become running
    offsets on the cluster and are broadcast back.
    """
    base = df.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("_mid"), _LOW_BITS)
    counts = base.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("long").alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOW_BITS)
    return (base.withColumn("_pid", pid)
            .join(F.broadcast(offsets), on="_pid", how="left")
            .withColumn("_pos", F.col("_off") + local)
            .drop("_pid", "_off", "_mid"))


def chunk_layout(df: DataFrame, split_key: str | None, chunk_size: int = 1000,
                 keyless: str = "single-chunk", facts: dict | None = None) -> tuple[DataFrame, dict]:
    """Add ``chunk_id``, ``_pos`` (0-based position in the chunk, in key
    order for keyed chunks) and ``_chunk_rows`` (rows in that chunk).

    Also returns scalar facts about the table: ``n_rows``, ``n_keys``,
    ``n_null``, ``n_chunks`` and ``keyed``.
    """
    n = check_chunk_size(chunk_size)
    if split_key is None:
        labelled = assign_chunks(df, None, n, keyless=keyless)
        count = (facts or table_facts(df, None))["n_rows"]
        laid = dense_positions(labelled)
        facts = {"n_rows": count, "n_keys": 0, "n_null": 0, "n_chunks": 1 if count else 0, "keyed": False}
        return laid.withColumn("_chunk_rows", F.lit(count).cast("long")), facts
    key = F.col("`" + split_key.replace("`", "``") + "`")
    facts = facts or table_facts(df, split_key)
    n_keys, n_null = facts["n_keys"], facts["n_null"]
    with_nulls = df.where(key.isNotNull()).withColumn("_pos", F.lit(None).cast("long"))
    if n_null:
        null_rows = dense_positions(df.where(key.isNull()))
        with_nulls = with_nulls.unionByName(null_rows)
    ranked = assign_chunks(with_nulls, split_key, n, rank_col="_rank", n_keys=n_keys)
    c = F.col("chunk_id")
    first_rank = F.when(c == 0, F.lit(0)).otherwise(c * n + 1)
    keyed_rows = F.when(c == 0, F.least(F.lit(n + 1), F.lit(n_keys))).otherwise(
        F.least(F.lit(n), F.lit(n_keys) - c * n - 1))
    laid = (ranked
            .withColumn("_pos", F.when(c == NULL_CHUNK_ID, F.col("_pos")).otherwise(F.col("_rank") - first_rank))
            .withColumn("_chunk_rows", F.when(c == NULL_CHUNK_ID, F.lit(n_null)).otherwise(keyed_rows).cast("long"))
            .drop("_rank"))
    facts = {"n_rows": n_keys + n_null, "n_keys": n_keys, "n_null": n_null,
             "n_chunks": n_chunks_exact(n_keys, n_null, n), "keyed": True}
    return laid, facts


def with_statements(laid: DataFrame, rows_per_statement: int = 0) -> DataFrame:
    """Add ``stmt_id``, ``_first_in_stmt``, ``_last_in_stmt``, ``_first_in_chunk``.

    ``rows_per_statement = 0`` makes each chunk one statement; otherwise a
    chunk's rows, in order, are cut into statements of that many rows, the
    last holding the rest.
    """
    r = int(rows_per_statement)
    if r < 0:
        raise ValueError("rows_per_statement must be 0 or positive")
    pos, rows = F.col("_pos"), F.col("_chunk_rows")
    if r == 0:
        stmt = F.lit(0).cast("long")
        first = pos == 0
        last = pos == rows - 1
    else:
        stmt = F.expr(f"_pos div {r}")
        first = (pos % r) == 0
        last = ((pos % r) == r - 1) | (pos == rows - 1)
    return laid.withColumns({"stmt_id": stmt.cast("long"), "_first_in_stmt": first,
                             "_last_in_stmt": last, "_first_in_chunk": pos == 0})


def chunk_header(chunk_id: Column, lo: Column, hi: Column, full_name: str | Column, keyed: bool | Column) -> Column:
    """The comment line that opens a chunk in a data file."""
    single = F.concat(F.lit("-- Single chunk on "), full_name if isinstance(full_name, Column) else F.lit(full_name))
    return (F.when(~(keyed if isinstance(keyed, Column) else F.lit(keyed)), single)
            .when(chunk_id == NULL_CHUNK_ID, F.lit("-- Chunk -1 - rows with a null key"))
            .otherwise(F.concat(F.lit("-- Chunk "), chunk_id.cast("string"), F.lit(" - from "),
                                lo.cast("string"), F.lit(" to "), F.coalesce(hi.cast("string"), F.lit("0")))))


def header_bounds(ranges: DataFrame) -> DataFrame:
    """``(chunk_id, _h_lo, _h_hi)`` with bounds printed as integers (timestamps
    as epoch microseconds)."""
    dtype = ranges.schema["lo"].dataType
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        lo, hi = F.col("lo"), F.col("hi")
    else:
        lo, hi = key_order_value(F.col("lo"), dtype), key_order_value(F.col("hi"), dtype)
    return ranges.select("chunk_id", lo.alias("_h_lo"), hi.alias("_h_hi"))

