"""Jobs over all databases of a server.

The tables of schema ``rentalshop`` lie in files of their own, those of all
other schemas together in ``server_rows``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.functions.literals import col_ref
from chunkwise.jobs.rentalshop import EXPORT_COLUMNS, SCHEMA, database_export_gzip
from chunkwise.local import local_frame
from chunkwise.operators.profile import cut_points, sketch_keys
from chunkwise.operators.ranking import key_order_value
from chunkwise.operators.reads import read_conditions, table_keys
from chunkwise.plans.ddl import definitions_from_catalog
from chunkwise.plans.export import Selection, export_tables, resolve_specs
from chunkwise.plans.manytables import export_row_store, refuse_shared_names
from chunkwise.plans.validate import spark_type_name
from chunkwise.sinks.sqlfiles import DumpOptions
from chunkwise.sources.catalog import ServerCatalog, key_candidates
from chunkwise.sources.restore import column_profiles, restore_database
from chunkwise.sources.rowstore import RowStore
from chunkwise.sources.tables import ParquetSource
from chunkwise.spec import TableSpec
from chunkwise.storage import new_scratch_dir


def _server(spark: SparkSession, data_dir: str) -> tuple[RowStore, list[TableSpec], list[TableSpec]]:
    """The row store, the selected tables with files of their own, and those in the row store."""
    catalog = ServerCatalog.from_parquet(spark, data_dir)
    specs = resolve_specs(catalog, Selection(all_databases=True))
    store = RowStore(spark.read.parquet(f"{data_dir}/server_rows.parquet"), catalog)
    return store, [s for s in specs if s.schema == SCHEMA], [s for s in specs if s.schema != SCHEMA]


def all_databases_export(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Dump every base table of every database into one folder; a summary row for each."""
    store, own, stored = _server(spark, data_dir)
    opts = DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk")
    refuse_shared_names(own + stored)
    dest = dest or new_scratch_dir(spark, "export")
    parts = [export_tables(spark, ParquetSource(data_dir), own, dest, opts, catalog=store.catalog), export_row_store(store, stored, dest, opts)]
    return reduce(DataFrame.unionByName, parts).select(*EXPORT_COLUMNS)


def server_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditions that cut every table of the server into 64 reads of about equal size."""
    store, own, stored = _server(spark, data_dir)
    source = ParquetSource(data_dir)
    keys = [table_keys(source.read(spark, s.schema, s.name), s.schema, s.name, s.split_key) for s in own]
    known = local_frame(spark, [(s.schema, s.name, s.split_key) for s in stored], "table_schema string, table_name string, split_key string")
    split = F.col("split_key")
    rows = store.rows.join(F.broadcast(known), ["table_schema", "table_name"])
    keys.append(rows.select("table_schema", "table_name", "split_key", F.coalesce(store.is_time(split), F.lit(False)).alias("is_time"),
                            store.key_value(split).alias("key")))
    return read_conditions(reduce(DataFrame.unionAll, keys), 64)


def derived_catalog_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A CREATE TABLE statement for every base table, built from the catalog alone."""
    catalog = ServerCatalog.from_parquet(spark, data_dir)
    return definitions_from_catalog(catalog.tables, catalog.columns)


def restored_database_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump one database, restore it from its files alone, and profile every restored column."""
    dest = new_scratch_dir(spark, "export")
    database_export_gzip(spark, data_dir, dest)
    tables = restore_database(spark, dest, new_scratch_dir(spark, "restored"))
    types = [(t, f.name, spark_type_name(f.dataType)) for t, df in tables.items() for f in df.schema.fields]
    profiles = reduce(DataFrame.unionAll, [column_profiles(df, t) for t, df in tables.items()])
    named = local_frame(spark, types, "table_name string, column_name string, spark_type string")
    return profiles.join(F.broadcast(named), ["table_name", "column_name"]).select(
        "table_name", "column_name", "ordinal_position", "spark_type", "n_rows", "n_null", "n_distinct")


def server_key_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, extremes and 15 cut points of every column that could split its table."""
    store, own, stored = _server(spark, data_dir)
    names = ["table_schema", "table_name", "column_name"]
    selected = local_frame(spark, [(s.schema, s.name) for s in own + stored], "table_schema string, table_name string")
    candidates = key_candidates(store.catalog.tables, store.catalog.columns).join(selected, names[:2]).select(*names)
    source, keys = ParquetSource(data_dir), []
    for s in own:
        df = source.read(spark, s.schema, s.name)
        columns = [r.column_name for r in candidates.where((F.col("table_schema") == s.schema) & (F.col("table_name") == s.name)).collect()]
        if columns:
            each = F.array(*[F.struct(F.lit(c).alias("column_name"), key_order_value(col_ref(c), df.schema[c].dataType).alias("key")) for c in columns])
            keys.append(df.select(F.lit(s.schema).alias("table_schema"), F.lit(s.name).alias("table_name"), F.inline(each)))
    rows = store.rows.join(F.broadcast(candidates), names[:2])
    keys.append(rows.select(*names, store.key_value(F.col("column_name")).alias("key")))
    found = candidates.join(sketch_keys(reduce(DataFrame.unionAll, keys), names), names, "left")
    n_keys = F.coalesce(F.col("n_rows") - F.col("n_null"), F.lit(0))
    return found.select(*names, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_null", F.lit(0)).alias("n_null"), "min_key", "max_key",
                        cut_points(F.col("sketch"), n_keys, 16).alias("cut_points"))
