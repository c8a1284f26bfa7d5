"""Export tables and whole databases as MySQL-compatible SQL dumps on Spark.

Tables are read as DataFrames (Parquet, JDBC or the Spark catalog), cut into
equal-depth key ranges by an exact distributed rank, rendered into INSERT
tuples with native Spark expressions, and written as plain or gzipped SQL
files in parallel, together with one definition file per table.
"""

from chunkwise.spec import KeylessTableError, TableSpec

__all__ = ["KeylessTableError", "TableSpec"]
