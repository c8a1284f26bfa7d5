"""Jobs over Parquet tables that declare no keys (the shared star schema).

Parquet carries no key metadata, so split keys are declared here: the first
column of each table, except ``lineitem`` and ``conversations``, which have
no single-column key. A declared key that turns out to repeat is rejected and
the table is exported as keyless.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.local import local_frame
from chunkwise.functions.literals import col_ref
from chunkwise.operators.chunks import chunk_counts
from chunkwise.operators.render import render_rows
from chunkwise.operators.statements import insert_statements
from chunkwise.plans.ddl import derive_create_table
from chunkwise.plans.export import export_tables
from chunkwise.sinks.sqlfiles import DumpOptions
from chunkwise.sources.tables import ParquetSource
from chunkwise.spec import TableSpec
from chunkwise.storage import new_scratch_dir

SCHEMA = "shared"
SHARED_TABLES = ["region", "nation", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
                 "embeddings", "pages", "benchmark", "labels", "conversations"]
# Declared split keys: the first column, or None where no column is a key.
SHARED_KEYS = {"region": "r_regionkey", "nation": "n_nationkey", "customer": "c_custkey", "supplier": "s_suppkey",
               "part": "p_partkey", "orders": "o_orderkey", "lineitem": None, "events": "event_id",
               "documents": "doc_id", "embeddings": "vec_id", "pages": "page_id", "benchmark": "item_id",
               "labels": "doc_id", "conversations": None}


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetSource(data_dir).read(spark, SCHEMA, table)


def checked_key(df: DataFrame, key: str | None) -> str | None:
    """``key`` if its non-null values are unique, else None (keyless)."""
    if key is None:
        return None
    row = df.agg(F.count(col_ref(key)).alias("n"), F.count_distinct(col_ref(key)).alias("d")).first()
    return key if row["n"] == row["d"] else None


def declared_specs(spark: SparkSession, data_dir: str, tables: list[str]) -> list[TableSpec]:
    """Specs with declared keys, each checked for uniqueness (checks run as
    concurrent jobs)."""
    def spec(t: str) -> TableSpec:
        key = checked_key(_read(spark, data_dir, t), SHARED_KEYS[t])
        return TableSpec(SCHEMA, t, key, None, (key,) if key else ())

    with ThreadPoolExecutor(max_workers=4) as pool:
        return list(pool.map(spec, tables))


def shared_chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for spec in declared_specs(spark, data_dir, ["orders", "events", "documents", "labels", "lineitem", "conversations"]):
        parts.append(chunk_counts(_read(spark, data_dir, spec.name), spec.split_key, 1000, "single-chunk")
                     .select(F.lit(spec.name).alias("table_name"), "n_rows", "n_chunks"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_export(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = declared_specs(spark, data_dir, SHARED_TABLES)
    opts = DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk")
    dest = new_scratch_dir(spark, "export")
    summary = export_tables(spark, ParquetSource(data_dir), specs, dest, opts)
    return summary.select("table_schema", "table_name", "split_key", "n_rows", "n_chunks", "n_files")


def derived_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = []
    for spec in declared_specs(spark, data_dir, ["orders", "lineitem", "events", "documents", "embeddings"]):
        df = _read(spark, data_dir, spec.name)
        rows.append((spec.name, spec.split_key, derive_create_table(df.schema, spec.name, spec.split_key)))
    return local_frame(spark, rows, "table_name string, split_key string, create_statement string")


def orders_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    st = insert_statements(_read(spark, data_dir, "orders"), "o_orderkey", "orders", SCHEMA, 1000, 0)
    return st.select("chunk_id", "n_rows", "header", "sql")


def embedding_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_rows(_read(spark, data_dir, "embeddings"), keep=["vec_id"])


# ---- oracle SQL (DuckDB dialect): the same results stated as SQL over the same tables, for tests ----

ORDERS_STATEMENTS_SQL = r"""
WITH r AS (SELECT *, row_number() OVER (ORDER BY o_orderkey) - 1 AS rk FROM orders),
c AS (SELECT *, greatest(rk - 1, 0) // 1000 AS chunk_id FROM r),
g AS (SELECT chunk_id, count(*) AS n_rows, max(o_orderkey) AS max_k, max(rk) AS max_r,
             string_agg('(' || o_orderkey || ',' || o_custkey || ',''' || o_orderstatus || ''','
                        || regexp_replace(CAST(o_totalprice AS VARCHAR), '\.0$', '') || ','''
                        || strftime(o_orderdate, '%Y-%m-%d %H:%M:%S.%f') || ''',''' || o_orderpriority || ''')',
                        ',' || chr(10) ORDER BY o_orderkey) AS body
      FROM c GROUP BY chunk_id),
h AS (SELECT *, CASE WHEN max_r = (chunk_id + 1) * 1000 THEN max_k END AS hi FROM g)
SELECT chunk_id, n_rows,
       '-- Chunk ' || chunk_id || ' - from ' ||
       CASE WHEN chunk_id = 0 THEN 0 ELSE lag(hi) OVER (ORDER BY chunk_id) + 1 END ||
       ' to ' || coalesce(hi, 0) AS header,
       'INSERT INTO `orders` VALUES ' || chr(10) || body || ';' || chr(10) AS sql
FROM h
"""

SHARED_CHUNK_COUNTS_SQL = """
SELECT 'orders' AS table_name, count(*) AS n_rows,
       (CASE WHEN count(o_orderkey) = 0 THEN 0 ELSE greatest(1, ceil((count(o_orderkey) - 1) / 1000.0)) END)::BIGINT
       AS n_chunks FROM orders
UNION ALL
SELECT 'events', count(*),
       (CASE WHEN count(event_id) <> count(DISTINCT event_id) THEN (CASE WHEN count(*) > 0 THEN 1 ELSE 0 END)
             WHEN count(event_id) = 0 THEN 0 ELSE greatest(1, ceil((count(event_id) - 1) / 1000.0)) END
        + CASE WHEN count(event_id) = count(DISTINCT event_id) AND count(*) > count(event_id) THEN 1 ELSE 0 END)::BIGINT
FROM events
UNION ALL
SELECT 'documents', count(*),
       (CASE WHEN count(doc_id) = 0 THEN 0 ELSE greatest(1, ceil((count(doc_id) - 1) / 1000.0)) END)::BIGINT
FROM documents
UNION ALL
SELECT 'labels', count(*),
       (CASE WHEN count(doc_id) = 0 THEN 0 ELSE greatest(1, ceil((count(doc_id) - 1) / 1000.0)) END)::BIGINT
FROM labels
UNION ALL
SELECT 'lineitem', count(*), (CASE WHEN count(*) > 0 THEN 1 ELSE 0 END)::BIGINT FROM lineitem
UNION ALL
SELECT 'conversations', count(*), (CASE WHEN count(*) > 0 THEN 1 ELSE 0 END)::BIGINT FROM conversations
"""

ORACLE_SQL = {
    "insert_statements_orders": ORDERS_STATEMENTS_SQL,
    "chunk_counts": SHARED_CHUNK_COUNTS_SQL,
}
