"""INSERT statements, per chunk or in bounded batches, and their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.identifiers import full_name, quote_identifier
from chunkwise.functions.literals import with_tuple_sql
from chunkwise.operators.chunks import chunk_ranges
from chunkwise.operators.layout import chunk_header, chunk_layout, header_bounds, with_statements

# MySQL's packet limit that every dump file sets; a longer statement cannot load.
MAX_ALLOWED_PACKET = 1073741824


def insert_prefix(table: str) -> str:
    """Opening of every statement: note the space before the line feed."""
    return f"INSERT INTO {quote_identifier(table)} VALUES \n"


def insert_statements(df: DataFrame, split_key: str | None, table: str, schema: str = "",
                      chunk_size: int = 1000, rows_per_statement: int = 0,
                      keyless: str = "single-chunk") -> DataFrame:
    """One row per statement: ``(chunk_id, stmt_id, n_rows, header, sql)``.

    Tuples are in key order within each statement. ``header`` is set on the
    first statement of each chunk only. Each statement's rows are gathered
    into one value, so a statement holds at most ``chunk_size + 1`` rows, or
    ``rows_per_statement`` rows when that is set; give a keyless table a
    ``rows_per_statement`` so that no statement holds the whole table.
    """
    laid, facts = chunk_layout(df, split_key, chunk_size, keyless)
    rendered = with_tuple_sql(laid, columns=df.columns)
    stmts = with_statements(rendered, rows_per_statement)
    grouped = stmts.groupBy("chunk_id", "stmt_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "tuple_sql"))),
                                 lambda x: x["tuple_sql"]), ",\n").alias("_body"),
    )
    name = full_name(schema, table)
    if facts["keyed"]:
        bounds = header_bounds(chunk_ranges(df, split_key, chunk_size))
        grouped = grouped.join(bounds, on="chunk_id", how="left")
    else:
        grouped = grouped.withColumns({"_h_lo": F.lit(None).cast("long"), "_h_hi": F.lit(None).cast("long")})
    header = chunk_header(F.col("chunk_id"), F.col("_h_lo"), F.col("_h_hi"), name, facts["keyed"])
    return grouped.select(
        "chunk_id", "stmt_id", F.col("n_rows").cast("long"),
        F.when(F.col("stmt_id") == 0, header).alias("header"),
        F.concat(F.lit(insert_prefix(table)), F.col("_body"), F.lit(";\n")).alias("sql"),
    )


def statement_sizes(df: DataFrame, split_key: str | None, table: str, chunk_size: int = 1000,
                    rows_per_statement: int = 0, keyless: str = "single-chunk") -> DataFrame:
    """``(chunk_id, stmt_id, n_rows, n_bytes, max_row_bytes)`` without building
    any statement text: sizes are sums of tuple byte lengths."""
    laid, _ = chunk_layout(df, split_key, chunk_size, keyless)
    rendered = with_tuple_sql(laid, columns=df.columns)
    stmts = with_statements(rendered, rows_per_statement)
    prefix_bytes = len(insert_prefix(table).encode("utf-8"))
    agg = stmts.groupBy("chunk_id", "stmt_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("tuple_sql")).alias("_tb"),
        F.max(F.octet_length("tuple_sql")).alias("max_row_bytes"),
    )
    # prefix + tuples joined by ",\n" + ";\n"
    n_bytes = F.lit(prefix_bytes) + F.col("_tb") + 2 * (F.col("n_rows") - 1) + 2
    return agg.select("chunk_id", "stmt_id", F.col("n_rows").cast("long"), n_bytes.cast("long").alias("n_bytes"),
                      F.col("max_row_bytes").cast("long"))


def statements_over_limit(sizes: DataFrame, limit: int = MAX_ALLOWED_PACKET) -> DataFrame:
    """Statements longer than the packet limit."""
    return sizes.where(F.col("n_bytes") > F.lit(limit))
