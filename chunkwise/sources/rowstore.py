"""Many tables whose rows lie in one wide table.

Every row names its table in ``table_schema`` and ``table_name`` and fills the
columns that the catalog lists for it. A backup that collects hundreds of small
tables this way can be read, planned and dumped in one pass instead of one pass
for each table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.functions.literals import NULL_LITERAL, col_ref, value_literal, with_double_literals
from chunkwise.operators.ranking import key_order_value
from chunkwise.sources.catalog import NAME_COLS, ServerCatalog, table_schema_from_catalog

KEY_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.TimestampType, T.TimestampNTZType)


@dataclass(frozen=True)
class RowStore:
    rows: DataFrame
    catalog: ServerCatalog

    @property
    def stored(self) -> list[T.StructField]:
        """The columns that tables may fill."""
        return [f for f in self.rows.schema.fields if f.name not in NAME_COLS]

    def read(self, spark: SparkSession, schema: str, table: str) -> DataFrame:
        """One table with the columns of the catalog; those that are not stored are null."""
        own = self.rows.where((F.col("table_schema") == schema) & (F.col("table_name") == table))
        declared = table_schema_from_catalog(self.catalog.tables, self.catalog.columns, schema, table)
        stored = {f.name for f in self.stored}
        return own.select(*[col_ref(f.name) if f.name in stored else F.lit(None).cast(f.dataType).alias(f.name) for f in declared.fields])

    def column_lists(self) -> DataFrame:
        """``(table_schema, table_name, _columns)``: each table's columns in order."""
        listed = F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name")))
        return self.catalog.columns.groupBy(*NAME_COLS).agg(F.transform(listed, lambda c: c["column_name"]).alias("_columns"))

    def key_value(self, split_key: Column) -> Column:
        """The value of the column that ``split_key`` names, as a 64-bit integer in the same order."""
        found = [F.when(split_key == f.name, key_order_value(col_ref(f.name), f.dataType)) for f in self.stored if isinstance(f.dataType, KEY_TYPES)]
        return F.coalesce(*found, F.lit(None).cast("long"))

    def is_time(self, split_key: Column) -> Column:
        return split_key.isin([f.name for f in self.stored if f.dataType.typeName().startswith("timestamp")])


def with_table_tuples(store: RowStore, rows: DataFrame, out: str = "tuple_sql", timestamp_precision: int = 6) -> DataFrame:
    """Add ``out``: each row as the SQL tuple of its own table, whose columns ``_columns`` lists.

    Every stored column is rendered once; a tuple then picks its table's
    columns in order.
    """
    floating = {f.name: f"_lit_{i}" for i, f in enumerate(store.stored) if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    kept = rows.columns
    rows = with_double_literals(rows, [(f.name, floating[f.name], isinstance(f.dataType, T.FloatType)) for f in store.stored if f.name in floating])
    literals = [F.col(floating[f.name]) if f.name in floating else value_literal(col_ref(f.name), f.dataType, timestamp_precision) for f in store.stored]
    by_name = F.create_map(*[c for f, text in zip(store.stored, literals) for c in (F.lit(f.name), text)])
    fields = F.transform("_columns", lambda name: F.coalesce(F.try_element_at("_by_name", name), F.lit(NULL_LITERAL)))
    return rows.withColumn("_by_name", by_name).select(*[col_ref(c) for c in kept], F.concat(F.lit("("), F.concat_ws(",", fields), F.lit(")")).alias(out))
