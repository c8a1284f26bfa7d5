"""Whole-database export: select, snapshot, plan, write, summarise.

``export_database`` is the end-to-end job. It

1. selects tables from the catalog (all databases, listed databases and/or
   listed ``schema.table`` names) and validates every listed name;
2. takes each table's split key from the catalog, and applies the keyless
   policy before any file is written;
3. copies every selected table once to a staging folder (``snapshot_tables``)
   so that ranges, counts and files describe the same rows, and refuses
   tables that differ from the catalog or hold NaN or infinite numbers;
4. writes one definition file per table and the data files of each table;
5. returns one summary row per table.

Data files are published under their final names only when complete, so a
stopped export can be restarted with the same arguments and destination: it
reads the staging copy and the chunk plans of the stopped run, keeps the files already final and
writes the missing ones. A new export needs a folder without files of its
tables (``plans.runs``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.local import local_frame
from chunkwise.operators.chunks import chunk_counts, chunk_ranges
from chunkwise.operators.ranking import key_order_value
from chunkwise.plans.ddl import definitions_from_catalog, derive_create_table
from chunkwise.plans.runs import begin_run, note_finished, note_started
from chunkwise.plans.validate import refuse_invalid, refuse_unrenderable, validate_table
from chunkwise.sinks.sqlfiles import DumpOptions, dump_table, write_definition_file
from chunkwise.sources.catalog import ServerCatalog, parse_table_list, select_tables, split_keys
from chunkwise.sources.snapshot import open_snapshot, snapshot_tables
from chunkwise.sources.tables import read_source
from chunkwise.spec import KeylessTableError, TableSpec, check_chunk_size, check_keyless_policy
from chunkwise.storage import HadoopFS

SUMMARY_SCHEMA = ("table_schema string, table_name string, split_key string, n_rows long, n_chunks long, "
                  "n_statements long, n_files long")


@dataclass(frozen=True)
class Selection:
    databases: str | list[str] | None = None
    tables: str | list[str] | None = None
    all_databases: bool = False


def resolve_specs(catalog: ServerCatalog, selection: Selection) -> list[TableSpec]:
    """The selected tables with split keys and DDL from the catalog, sorted.

    Where the server's own CREATE TABLE text is missing, one is derived from
    the catalog's columns and keys.

    Listed names are validated first: one that is malformed or names no base
    table fails before anything is written.
    """
    if selection.tables:
        parse_table_list(selection.tables)
    chosen = select_tables(catalog.tables, selection.databases, selection.tables, selection.all_databases,
                           require_found=True)
    keys = split_keys(catalog.tables, catalog.columns)
    rows = chosen.join(keys, on=["table_schema", "table_name"], how="left")
    names = ["table_schema", "table_name"]
    rows = rows.join(definitions_from_catalog(catalog.tables, catalog.columns).withColumnRenamed("create_statement", "derived"), names, "left")
    if catalog.ddl is not None:
        rows = rows.join(catalog.ddl.groupBy(*names).agg(F.first("create_statement").alias("own")), names, "left")
    else:
        rows = rows.withColumn("own", F.lit(None).cast("string"))
    rows = rows.withColumn("ddl", F.coalesce("own", "derived"))
    # one row per selected table: catalog metadata, not table data
    found = rows.select("table_schema", "table_name", "split_key", "ddl").collect()
    return sorted((TableSpec(r.table_schema, r.table_name, r.split_key, r.ddl) for r in found),
                  key=lambda s: (s.schema, s.name))


def keyless_specs(specs: list[TableSpec]) -> list[tuple[str, str]]:
    return [(s.schema, s.name) for s in specs if s.split_key is None]


def enforce_keyless_policy(specs: list[TableSpec], policy: str) -> None:
    if check_keyless_policy(policy) == "error":
        offending = keyless_specs(specs)
        if offending:
            raise KeylessTableError(offending)


def dry_run(spark: SparkSession, source, specs: list[TableSpec], chunk_size: int = 1000,
            keyless: str = "single-chunk") -> DataFrame:
    """Chunks per table, writing nothing and taking no snapshot:
    ``(table_schema, table_name, n_chunks)``."""
    check_chunk_size(chunk_size)
    enforce_keyless_policy(specs, keyless)
    parts = [chunk_counts(source.read(spark, s.schema, s.name), s.split_key, chunk_size, keyless)
             .select(F.lit(s.schema).alias("table_schema"), F.lit(s.name).alias("table_name"), "n_chunks")
             for s in specs]
    return _union(spark, parts, "table_schema string, table_name string, n_chunks long")


def export_plan(spark: SparkSession, tables: dict[str, DataFrame], specs: list[TableSpec], chunk_size: int = 1000,
                n_files: int = 8, keyless: str = "single-chunk", save_to: str | None = None,
                options: DumpOptions | None = None) -> DataFrame:
    """Every chunk of every table with its range, rows and target file:
    ``(table_name, split_key, chunk_id, lo, hi, kind, n_rows, file_name)``.

    ``lo``/``hi`` are printed as integers (timestamps as epoch microseconds).
    With ``save_to`` the plan is written there as Parquet, or read from
    there when an earlier run already saved it.
    """
    opts = replace(options or DumpOptions(), chunk_size=chunk_size, n_files=n_files, keyless=keyless)
    fs = HadoopFS(spark)
    if save_to and fs.exists(f"{save_to.rstrip('/')}/_SUCCESS"):
        return spark.read.parquet(save_to)
    enforce_keyless_policy(specs, keyless)
    parts = []
    for s in specs:
        ranges = chunk_ranges(tables[s.name], s.split_key, chunk_size, keyless)
        dtype = ranges.schema["lo"].dataType
        prefix = f"{s.schema}.{s.name}-thread"
        parts.append(ranges.select(
            F.lit(s.name).alias("table_name"), F.lit(s.split_key).cast("string").alias("split_key"), "chunk_id",
            key_order_value(F.col("lo"), dtype).alias("lo"), key_order_value(F.col("hi"), dtype).alias("hi"),
            "kind", "n_rows",
            F.concat(F.lit(prefix), F.pmod(F.col("chunk_id"), F.lit(n_files)).cast("string"),
                     F.lit(opts.suffix)).alias("file_name")))
    plan = _union(spark, parts, "table_name string, split_key string, chunk_id long, lo long, hi long, kind string, "
                                "n_rows long, file_name string")
    if save_to:
        plan.write.mode("errorifexists").parquet(save_to)
        return spark.read.parquet(save_to)
    return plan


def _refuse_unfit(spark: SparkSession, spec: TableSpec, df: DataFrame, catalog: ServerCatalog | None) -> None:
    """Raise when the table differs from its definition or holds numbers that SQL lacks."""
    if catalog is not None:
        refuse_invalid(validate_table(spark, spec.schema, spec.name, df, catalog.tables, catalog.columns))
    refuse_unrenderable(df, spec.name)


def export_tables(spark: SparkSession, source, specs: list[TableSpec], dest: str,
                  options: DumpOptions | None = None, work_dir: str | None = None,
                  catalog: ServerCatalog | None = None, parallel_tables: int = 4) -> DataFrame:
    """Snapshot and dump the given tables; one summary row per table:
    ``(table_schema, table_name, split_key, n_rows, n_chunks, n_statements, n_files)``.

    Up to ``parallel_tables`` tables are submitted as concurrent Spark jobs,
    so small tables do not leave the cluster idle while large ones run. The
    staging copy is deleted at the end, but stays after a failure, for the
    restart; a restarted run leaves it where it is.

    Before any file is written, tables with NaN or infinite numbers are
    refused, and with a ``catalog`` also those that differ from their
    definition in columns, types or nulls. Leave the catalog out for a source
    whose types differ from the server's.
    """
    opts = (options or DumpOptions()).validated(spark)
    enforce_keyless_policy(specs, opts.keyless)
    fs = HadoopFS(spark)
    run = begin_run(spark, specs, dest, opts, work_dir)
    fs.mkdirs(dest)
    workers = max(1, min(parallel_tables, len(specs)))
    if run.restarted:
        snap = open_snapshot(spark, [f"{s.schema}.{s.name}" for s in specs], run.snapshot)
    else:
        try:
            snap = snapshot_tables(spark, {f"{s.schema}.{s.name}": read_source(source, spark, s.schema, s.name, s.split_key) for s in specs},
                                   run.snapshot, parallel=workers)
            with ThreadPoolExecutor(max_workers=workers) as pool:
                list(pool.map(lambda s: _refuse_unfit(spark, s, snap.tables[f"{s.schema}.{s.name}"], catalog), specs))
        except Exception:  # half a copy, or one that may not be written, is of no use to a restart
            fs.delete_own_dir(run.snapshot)
            raise
        note_started(spark, run)

    def one(s: TableSpec) -> tuple:
        df = snap.tables[f"{s.schema}.{s.name}"]
        ddl = s.ddl or derive_create_table(df.schema, s.name, s.split_key, s.primary_key)
        write_definition_file(spark, s, ddl, dest, opts, work_dir, keep_final=True)
        result = dump_table(df, s, dest, opts, work_dir, keep_final=True, plans=f"{run.snapshot}/plans/{specs.index(s)}")
        files = result.files.collect()
        return (s.schema, s.name, s.split_key, int(result.facts["n_rows"]),
                int(sum(r.n_chunks or 0 for r in files)), result.n_statements, len(files))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        summary = list(pool.map(one, specs))
    note_finished(spark, run)
    if not run.restarted:
        fs.delete_own_dir(run.snapshot)
    return local_frame(spark, summary, SUMMARY_SCHEMA)


def export_database(spark: SparkSession, source, catalog: ServerCatalog, dest: str,
                    selection: Selection, options: DumpOptions | None = None,
                    work_dir: str | None = None, validate: bool = True) -> DataFrame:
    """Select tables from the catalog and dump them; see the module notes.

    With ``validate``, tables that differ from the catalog are refused.
    """
    opts = (options or DumpOptions()).validated(spark)
    specs = resolve_specs(catalog, selection)
    return export_tables(spark, source, specs, dest, opts, work_dir, catalog if validate else None)


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return local_frame(spark, [], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

