"""Table sources: Parquet folders, JDBC servers and catalog tables.

A source maps ``(schema, table)`` to a DataFrame of all its rows and
columns. Range reads filter on the split key, which Spark pushes down to the
Parquet scan or into the JDBC ``WHERE`` clause.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.identifiers import full_name, quote_identifier
from chunkwise.functions.literals import col_ref
from chunkwise.operators.reads import read_conditions, table_keys


@dataclass(frozen=True)
class ParquetSource:
    """Tables stored as ``<root>/<table>.parquet``; the schema name is not
    part of the path unless ``by_schema`` is set (``<root>/<schema>/<table>.parquet``)."""

    root: str
    by_schema: bool = False

    def path(self, schema: str, table: str) -> str:
        base = self.root.rstrip("/")
        return f"{base}/{schema}/{table}.parquet" if self.by_schema else f"{base}/{table}.parquet"

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return spark.read.parquet(self.path(schema, table))


@dataclass(frozen=True)
class JdbcSource:
    """A MySQL server. Credentials stay in ``properties`` and are handed to
    Spark's JDBC reader only. Sessions read times as UTC, as the conditions on
    timestamp keys are written. ``n_slices`` is the number of reads that a
    table with a key is cut into."""

    url: str
    properties: dict = field(default_factory=dict)
    n_slices: int = 64

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return self._jdbc(spark, full_name(schema, table))

    def _jdbc(self, spark: SparkSession, table: str, **options) -> DataFrame:
        return spark.read.jdbc(self.url, table, properties={"sessionInitStatement": "SET time_zone = '+00:00'"} | self.properties, **options)

    def read_by_key(self, spark: SparkSession, schema: str, table: str, key: str) -> DataFrame:
        """All rows, fetched by parallel reads that each cover about as many rows.

        The key column alone is read first, in even steps between its least and
        greatest value; its distribution gives the conditions of the real reads.
        Rows that change between both reads may be missed or read twice, so read
        from a quiet server or a paused replica.
        """
        name, quoted = full_name(schema, table), quote_identifier(key)
        least, greatest = self._jdbc(spark, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}) AS ends").first()
        if least is None:
            return self.read(spark, schema, table)
        # Spark's reader leaves the first step open to null keys and both ends open.
        keys = self._jdbc(spark, f"(SELECT {quoted} FROM {name}) AS keys_only", column=quoted, lowerBound=str(least), upperBound=str(greatest),
                          numPartitions=self.n_slices)
        plan = read_conditions(table_keys(keys, schema, table, key), self.n_slices)
        # At most one condition for each slice.
        return self._jdbc(spark, name, predicates=[r.predicate for r in plan.orderBy("slice_id").collect()])

    def read_ranges(self, spark: SparkSession, schema: str, table: str, key: str,
                    ranges: list[tuple[int, int | None, int | None]]) -> DataFrame:
        """The rows of each range ``(range_id, lo, hi)`` with ``range_id``, in key
        order; every range is a read of its own. ``hi`` None is the open tail,
        ``lo`` None the open head."""
        preds = [_range_predicate(quote_identifier(key), lo, hi) for _, lo, hi in ranges]
        return scan_key_ranges(self._jdbc(spark, full_name(schema, table), predicates=preds or ["1=0"]), key, ranges)


@dataclass(frozen=True)
class CatalogSource:
    """Tables registered in Spark's catalog as ``<schema>.<table>``."""

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        return spark.table(f"{quote_identifier(schema)}.{quote_identifier(table)}")


def read_source(source, spark: SparkSession, schema: str, table: str, split_key: str | None) -> DataFrame:
    """A whole table, by parallel reads where the source offers them and the table has a key."""
    if split_key is not None and hasattr(source, "read_by_key"):
        return source.read_by_key(spark, schema, table, split_key)
    return source.read(spark, schema, table)


def _range_predicate(key_sql: str, lo, hi) -> str:
    if lo is not None and hi is not None:
        return f"{key_sql} BETWEEN {int(lo)} AND {int(hi)}"
    if lo is not None:
        return f"{key_sql} >= {int(lo)}"
    if hi is not None:
        return f"{key_sql} <= {int(hi)}"
    return "1=1"


def scan_table(source, spark: SparkSession, schema: str, table: str) -> DataFrame:
    """All rows and columns of one table, in no particular order."""
    return source.read(spark, schema, table)


def scan_key_ranges(df: DataFrame, key: str, ranges: list[tuple[int, int | None, int | None]]) -> DataFrame:
    """Rows whose key lies in one of the inclusive ranges ``(range_id, lo, hi)``
    (``hi`` None: open tail), with ``range_id`` first and each range in
    ascending key order.

    The ranges' union is one filter that reaches the scan. Ordering uses a
    global sort, which Spark range-partitions, so a large range spans many
    tasks instead of one.
    """
    k = col_ref(key)

    def inside(lo, hi):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (k >= F.lit(lo))
        if hi is not None:
            cond = cond & (k <= F.lit(hi))
        return cond

    rid = None
    any_range = F.lit(False)
    for range_id, lo, hi in ranges:
        c = inside(lo, hi)
        any_range = any_range | c
        rid = F.when(c, F.lit(int(range_id))) if rid is None else rid.when(c, F.lit(int(range_id)))
    if rid is None:
        return df.where(F.lit(False)).select(F.lit(None).cast("int").alias("range_id"), *df.columns)
    picked = df.where(k.isNotNull() & any_range)
    return picked.select(rid.cast("int").alias("range_id"), *[col_ref(c) for c in df.columns]).orderBy("range_id", k)
