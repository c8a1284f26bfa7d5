"""Jobs over a dumped server: the catalog tables plus the tables of schema
``rentalshop``, all stored as ``<data_dir>/<table>.parquet``.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write
files put them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.local import local_frame
from chunkwise.functions.literals import col_ref, double_literal_frame
from chunkwise.operators.chunks import (
    approx_chunk_ranges,
    assign_chunks,
    assign_chunks_by_ranges,
    chunk_counts,
    chunk_ranges,
    merge_ranges_to_predicates,
)
from chunkwise.operators.profile import (
    approx_distinct_keys,
    approx_dump_size,
    find_unrenderable_values,
    profile_keys,
    table_stats,
)
from chunkwise.operators.render import escape_columns, render_rows
from chunkwise.operators.statements import insert_statements, statement_sizes, statements_over_limit
from chunkwise.plans.export import Selection, dry_run, export_plan, export_tables, resolve_specs
from chunkwise.plans.validate import validate_table
from chunkwise.sinks.sqlfiles import DumpOptions, definition_file_name, write_definition_file, write_sql_dump
from chunkwise.sources.catalog import (
    ServerCatalog,
    key_candidates,
    quote_identifiers,
    select_all_databases,
    select_databases,
    select_table_names,
    select_tables,
    spark_types,
    split_keys,
    stats_from_catalog,
    table_schema_from_catalog,
)
from chunkwise.sources.dumpfiles import dump_data_files, file_digests, restore_table, source_file_name
from chunkwise.sources.snapshot import snapshot_summary, snapshot_tables
from chunkwise.sources.tables import ParquetSource, scan_key_ranges
from chunkwise.spec import KeylessTableError, TableSpec
from chunkwise.storage import HadoopFS, new_scratch_dir

SCHEMA = "rentalshop"
TABLES = ["film", "patron", "address", "film_cast", "rental", "payment", "member_card", "audit_trail"]


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return ParquetSource(data_dir).read(spark, SCHEMA, table)


def _catalog(spark: SparkSession, data_dir: str) -> ServerCatalog:
    return ServerCatalog.from_parquet(spark, data_dir)


def _keys(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Split key of each rentalshop table, from the catalog (metadata only)."""
    cat = _catalog(spark, data_dir)
    rows = split_keys(cat.tables, cat.columns).where(F.col("table_schema") == SCHEMA).collect()
    return {r.table_name: r.split_key for r in rows}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- catalog -----------------------------------------------------------------

def catalog_size_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats_from_catalog(_catalog(spark, data_dir).tables, 1000)


def all_databases_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_all_databases(_catalog(spark, data_dir).tables)


def database_list_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_databases(_catalog(spark, data_dir).tables, "rentalshop,Reporting,mysql")


def table_list_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    names = "rentalshop.payment,rentalshop.payment, rentalshop.film,legacy.dotted.name,Reporting.nothing"
    return select_table_names(_catalog(spark, data_dir).tables, names)


def combined_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_tables(_catalog(spark, data_dir).tables, "rentalshop", "mysql.user,rentalshop.film,billing.nothing")


def quoted_table_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_identifiers(_catalog(spark, data_dir).tables)


def catalog_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return split_keys(cat.tables, cat.columns)


def catalog_spark_types(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return spark_types(cat.tables, cat.columns)


# ---- measuring the data --------------------------------------------------------

def _candidates(spark: SparkSession, data_dir: str) -> dict[str, list[tuple[str, str, bool]]]:
    cat = _catalog(spark, data_dir)
    rows = (key_candidates(cat.tables, cat.columns).where(F.col("table_schema") == SCHEMA)
            .orderBy("table_name", "ordinal_position").collect())
    out: dict[str, list[tuple[str, str, bool]]] = {t: [] for t in TABLES}
    for r in rows:
        if r.table_name in out:
            out[r.table_name].append((r.column_name, r.role, bool(r.chosen)))
    return out


def split_key_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = _candidates(spark, data_dir)
    return _union([profile_keys(_read(spark, data_dir, t), t, cands[t]) for t in TABLES])


def approx_key_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = _candidates(spark, data_dir)
    return _union([approx_distinct_keys(_read(spark, data_dir, t), t, [c for c, _, _ in cands[t]]) for t in TABLES])


def rendered_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([table_stats(_read(spark, data_dir, t), t, 1000) for t in TABLES])


def estimated_dump_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([approx_dump_size(_read(spark, data_dir, t), t) for t in TABLES])


def estimates_against_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    est = stats_from_catalog(_catalog(spark, data_dir).tables).where(F.col("table_schema") == SCHEMA)
    exact = _union([chunk_counts(_read(spark, data_dir, t), keys.get(t), 1000, "single-chunk")
                    .select(F.lit(t).alias("table_name"), "n_rows", "n_chunks") for t in TABLES])
    joined = exact.join(est.select("table_name", "est_rows", "est_chunks"), on="table_name", how="left")
    row_error = F.when(F.col("est_rows").isNull() | (F.col("est_rows") == 0), F.lit(None)).otherwise(
        (F.col("n_rows") - F.col("est_rows")) / F.col("est_rows"))
    return joined.select("table_name", "est_rows", "n_rows", "est_chunks", "n_chunks", row_error.alias("row_error"))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    return _union([validate_table(spark, SCHEMA, t, _read(spark, data_dir, t), cat.tables, cat.columns) for t in TABLES])


def unwritable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    from chunkwise.jobs.shared import SHARED_KEYS

    parts = [find_unrenderable_values(_read(spark, data_dir, "film"), "film", "film_id"),
             find_unrenderable_values(_read(spark, data_dir, "payment"), "payment", "payment_id")]
    for t in ["events", "embeddings", "orders", "lineitem", "customer", "supplier", "part"]:
        parts.append(find_unrenderable_values(_read(spark, data_dir, t), t, SHARED_KEYS[t]))
    return _union(parts)


# ---- chunks ------------------------------------------------------------------

def payment_chunk_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_ranges(_read(spark, data_dir, "payment"), "payment_id", 1000)


def member_card_timestamp_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_ranges(_read(spark, data_dir, "member_card"), "issued_at", 1000)


def member_card_nullable_key_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunk_ranges(_read(spark, data_dir, "member_card"), "card_no", 1000)


def payment_chunk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _read(spark, data_dir, "payment").select("payment_id")
    return assign_chunks(keys, "payment_id", 1000).select("payment_id", "chunk_id")


def rental_labels_from_earlier_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    rental = _read(spark, data_dir, "rental")
    earlier = rental.where(F.col("rental_date") < F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    ranges = chunk_ranges(earlier, "rental_id", 5000)
    return assign_chunks_by_ranges(rental.select("rental_id"), "rental_id", ranges).select("rental_id", "chunk_id")


def audit_trail_single_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_chunks(_read(spark, data_dir, "audit_trail"), None, 1000, keyless="single-chunk")


def payment_read_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_ranges_to_predicates(payment_chunk_ranges(spark, data_dir), 64)


def payment_approx_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_chunk_ranges(_read(spark, data_dir, "payment"), "payment_id", 50_000)


def chunk_file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_export_plan(spark, data_dir).select("table_name", "chunk_id", F.regexp_replace(
        "file_name", r"\.gz$", "").alias("file_name"))


def full_export_plan(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    keys = _keys(spark, data_dir)
    specs = [TableSpec(SCHEMA, t, keys.get(t)) for t in TABLES]
    tables = {t: _read(spark, data_dir, t) for t in TABLES}
    return export_plan(spark, tables, specs, 1000, 8, "single-chunk", save_to=save_to)


def saved_export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export plan, saved under a fresh folder so a restarted export can
    reuse it; a second call with that folder reads it back."""
    folder = new_scratch_dir(spark, "plan")
    return full_export_plan(spark, data_dir, save_to=folder)


def chunk_byte_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = []
    for t, key in [("film", "film_id"), ("payment", "payment_id"), ("rental", "rental_id")]:
        sizes = statement_sizes(_read(spark, data_dir, t), key, t, 1000, 0)
        parts.append(sizes.select(F.lit(t).alias("table_name"), "chunk_id", "n_rows", "n_bytes", "max_row_bytes"))
    return _union(parts)


def oversized_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    parts = []
    for t in TABLES:
        sizes = statement_sizes(_read(spark, data_dir, t), keys.get(t), t, 1000, 0, "single-chunk")
        parts.append(statements_over_limit(sizes).select(F.lit(t).alias("table_name"), "chunk_id", "n_rows", "n_bytes"))
    return _union(parts)


# ---- scans and snapshots -------------------------------------------------------

def payment_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "payment")


def payment_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_key_ranges(_read(spark, data_dir, "payment"), "payment_id", [(0, -500, -1), (1, 1000, 5000), (2, 100000, None)])


def table_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = _keys(spark, data_dir)
    staging = new_scratch_dir(spark, "snapshot")
    snap = snapshot_tables(spark, {t: _read(spark, data_dir, t) for t in TABLES}, staging)
    # eight summary rows, gathered before the staging copy is removed
    rows = snapshot_summary(snap, keys).collect()
    HadoopFS(spark).delete_own_dir(staging)
    return local_frame(spark, rows, "table_name string, n_rows long, key_sum decimal(38,0)")


# ---- rendering -----------------------------------------------------------------

def film_escaped(spark: SparkSession, data_dir: str) -> DataFrame:
    return escape_columns(_read(spark, data_dir, "film"))


def payment_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_rows(_read(spark, data_dir, "payment"), keep=["payment_id"])


def film_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    return render_rows(_read(spark, data_dir, "film"), keep=["film_id"])


def member_card_binary_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    rendered = render_rows(_read(spark, data_dir, "member_card"), keep=["issued_at"])
    return rendered.select("issued_at", F.col("tuple_sql").cast("binary").alias("tuple_sql"))


def double_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    film = double_literal_frame(_read(spark, data_dir, "film").select("film_id", "popularity"), "popularity")
    pay = double_literal_frame(_read(spark, data_dir, "payment").select("payment_id", "fx_rate"), "fx_rate")
    return film.select(F.lit("film").alias("source"), F.col("film_id").alias("id"), "literal").unionByName(
        pay.select(F.lit("payment").alias("source"), F.col("payment_id").alias("id"), "literal"))


# ---- statements ------------------------------------------------------------------

def payment_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    st = insert_statements(_read(spark, data_dir, "payment"), "payment_id", "payment", SCHEMA, 1000, 0)
    return st.select("chunk_id", "n_rows", "header", "sql")


def payment_batched_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return insert_statements(_read(spark, data_dir, "payment"), "payment_id", "payment", SCHEMA, 1000, 100)


def audit_trail_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    st = insert_statements(_read(spark, data_dir, "audit_trail"), None, "audit_trail", SCHEMA, 1000, 1000, "single-chunk")
    return st.select("stmt_id", "n_rows", "sql")


# ---- files -----------------------------------------------------------------------

def _with_digests(spark: SparkSession, files: DataFrame, folder: str) -> DataFrame:
    paths = [p for p, _ in HadoopFS(spark).list_files(folder)]
    names = set(r.file_name for r in files.select("file_name").collect())
    digests = file_digests(spark, [p for p in paths if p.rsplit("/", 1)[-1] in names])
    return files.join(digests, on="file_name", how="left")


def payment_dump_files(spark: SparkSession, data_dir: str, compress: bool = False, level: int = 1) -> DataFrame:
    dest = new_scratch_dir(spark, "dump")
    opts = DumpOptions(chunk_size=1000, n_files=4, compress=compress, compress_level=level)
    files = write_sql_dump(_read(spark, data_dir, "payment"), TableSpec(SCHEMA, "payment", "payment_id"), dest, opts)
    return _with_digests(spark, files, dest)


def payment_gzip_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_dump_files(spark, data_dir, compress=True, level=1)


def film_dump_files_without_use(spark: SparkSession, data_dir: str) -> DataFrame:
    dest = new_scratch_dir(spark, "dump")
    opts = DumpOptions(chunk_size=1000, n_files=2, skip_use_database=True)
    files = write_sql_dump(_read(spark, data_dir, "film"), TableSpec(SCHEMA, "film", "film_id"), dest, opts)
    return _with_digests(spark, files, dest)


def payment_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """payment restored from its plain and gzipped dumps; the two restores
    must agree, and the plain one is returned."""
    payment = _read(spark, data_dir, "payment")
    schema = payment.schema
    restored = []
    for compress in (False, True):
        dest = new_scratch_dir(spark, "dump")
        opts = DumpOptions(chunk_size=1000, n_files=4, compress=compress)
        write_sql_dump(payment, TableSpec(SCHEMA, "payment", "payment_id"), dest, opts)
        restored.append(restore_table(spark, dump_data_files(spark, dest, SCHEMA, "payment"), _catalog_schema(spark, data_dir, "payment", schema)))
    plain, gz = restored
    found = compare_rows(plain, gz).first()
    if found.n_missing or found.n_extra:
        raise RuntimeError("plain and gzipped dumps restore to different rows")
    return plain


def _catalog_schema(spark: SparkSession, data_dir: str, table: str, fallback):
    """The table's Spark schema as the catalog declares it."""
    cat = _catalog(spark, data_dir)
    declared = table_schema_from_catalog(cat.tables, cat.columns, SCHEMA, table)
    return declared if declared.fields else fallback


# ---- whole exports ---------------------------------------------------------------

def _export(spark: SparkSession, data_dir: str, selection: Selection, opts: DumpOptions,
            dest: str | None = None) -> tuple[DataFrame, str]:
    cat = _catalog(spark, data_dir)
    specs = resolve_specs(cat, selection)
    dest = dest or new_scratch_dir(spark, "export")
    summary = export_tables(spark, ParquetSource(data_dir), specs, dest, opts, catalog=cat)
    return summary, dest


EXPORT_COLUMNS = ["table_schema", "table_name", "split_key", "n_rows", "n_chunks", "n_files"]


def database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    opts = DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk")
    return _export(spark, data_dir, Selection(databases=SCHEMA), opts)[0].select(*EXPORT_COLUMNS)


def database_export_gzip(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    opts = DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk", compress=True, compress_level=9)
    return _export(spark, data_dir, Selection(databases=SCHEMA), opts, dest)[0].select(*EXPORT_COLUMNS)


def named_tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    opts = DumpOptions(chunk_size=1000, n_files=4, keyless="single-chunk")
    sel = Selection(tables="rentalshop.payment,rentalshop.film,rentalshop.payment")
    return _export(spark, data_dir, sel, opts)[0].select(*EXPORT_COLUMNS)


def batched_export(spark: SparkSession, data_dir: str) -> DataFrame:
    opts = DumpOptions(chunk_size=50000, rows_per_statement=1000, n_files=8, keyless="single-chunk",
                       add_drop_table=True, skip_use_database=True)
    summary, _ = _export(spark, data_dir, Selection(databases=SCHEMA), opts)
    return summary.select("table_schema", "table_name", "split_key", "n_rows", "n_chunks", "n_statements", "n_files")


def dry_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = resolve_specs(_catalog(spark, data_dir), Selection(databases=SCHEMA))
    return dry_run(spark, ParquetSource(data_dir), specs, 1000, "single-chunk")


def keyless_tables_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export under policy 'error'; it must fail before writing and
    name the offending tables, which are returned."""
    dest = new_scratch_dir(spark, "export")
    try:
        _export(spark, data_dir, Selection(databases=SCHEMA), DumpOptions(keyless="error"), dest)
    except KeylessTableError as err:
        if HadoopFS(spark).list_files(dest):
            raise RuntimeError("files were written before the keyless check") from err
        return local_frame(spark, err.tables, "table_schema string, table_name string")
    raise RuntimeError("export with keyless tables did not fail under policy 'error'")


def definition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    specs = resolve_specs(cat, Selection(databases=SCHEMA))
    dest = new_scratch_dir(spark, "definitions")
    opts = DumpOptions(add_drop_table=True)
    for s in specs:
        write_definition_file(spark, s, s.ddl, dest, opts)
    texts = spark.read.text(dest, wholetext=True).select(
        source_file_name().alias("file_name"), F.col("value").alias("content"))
    names = local_frame(spark, [(s.schema, s.name, definition_file_name(s.schema, s.name, opts)) for s in specs],
                                  "table_schema string, table_name string, file_name string")
    return names.join(texts, on="file_name", how="left").select("table_schema", "table_name", "file_name", "content")


def dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the database, read the files back and compare them with the source, per table."""
    return _reconciled_export(spark, data_dir, DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk"))


def gzip_dump_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same comparison for a gzip-compressed export; an incomplete gzip stream fails the job."""
    return _reconciled_export(spark, data_dir, DumpOptions(chunk_size=1000, n_files=8, keyless="single-chunk", compress=True, compress_level=9))


def _reconciled_export(spark: SparkSession, data_dir: str, opts: DumpOptions) -> DataFrame:
    _, dest = _export(spark, data_dir, Selection(databases=SCHEMA), opts)
    return reconcile_dump(spark, data_dir, dest, opts)


def compare_rows(source: DataFrame, dumped: DataFrame) -> DataFrame:
    """One row that compares two tables as multisets: n_rows_source, n_rows_dumped, n_missing, n_extra.

    Floating-point numbers are compared by their digits, as grouping takes
    -0.0 and 0.0 for the same.
    """
    def exact(df: DataFrame, in_source: int) -> DataFrame:
        columns = [col_ref(f.name).cast("string") if f.dataType.typeName() in ("float", "double") else col_ref(f.name) for f in df.schema.fields]
        return df.select(*[c.alias(f"c{i}") for i, c in enumerate(columns)], F.lit(in_source).alias("s"), F.lit(1 - in_source).alias("d"))

    both = exact(source, 1).unionAll(exact(dumped, 0))
    counted = both.groupBy(*both.columns[:-2]).agg(F.sum("s").alias("s"), F.sum("d").alias("d"))
    sums = {"n_rows_source": F.col("s"), "n_rows_dumped": F.col("d"),
            "n_missing": F.greatest(F.col("s") - F.col("d"), F.lit(0)), "n_extra": F.greatest(F.col("d") - F.col("s"), F.lit(0))}
    return counted.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def reconcile_dump(spark: SparkSession, data_dir: str, dest: str, opts: DumpOptions) -> DataFrame:
    """Compare every table with its dump, and count its definition files, which are read to their end."""
    fs = HadoopFS(spark)
    rows = []
    for t in TABLES:
        source = _read(spark, data_dir, t)
        dumped = restore_table(spark, dump_data_files(spark, dest, SCHEMA, t), source.schema)
        definition = f"{dest}/{definition_file_name(SCHEMA, t, opts)}"
        n_def = int(fs.exists(definition) and spark.read.text(definition).count() > 0)
        rows.append(compare_rows(source, dumped).select(F.lit(t).alias("table_name"), "*", F.lit(n_def).cast("long").alias("n_definition_files")))
    return _union(rows)


# ---- oracle SQL (DuckDB dialect): the same results stated as SQL over the same tables, for tests ----

def _ranges_sql(table: str, key: str, size: int) -> str:
    return f"""
WITH r AS (SELECT {key} AS k, row_number() OVER (ORDER BY {key}) - 1 AS r FROM {table} WHERE {key} IS NOT NULL),
c AS (SELECT greatest(r - 1, 0) // {size} AS chunk_id, max(k) AS max_k, min(k) AS min_k, max(r) AS max_r,
             count(*) AS n_rows FROM r GROUP BY 1),
b AS (SELECT chunk_id, CASE WHEN max_r = (chunk_id + 1) * {size} THEN max_k END AS hi, min_k, n_rows FROM c)
SELECT chunk_id,
       CASE WHEN chunk_id = 0 THEN least(0, min_k) ELSE lag(hi) OVER (ORDER BY chunk_id) + 1 END AS lo,
       hi, CASE WHEN hi IS NULL THEN 'tail' ELSE 'bounded' END AS kind, n_rows
FROM b
UNION ALL
SELECT -1, NULL, NULL, 'null', count(*) FROM {table} WHERE {key} IS NULL HAVING count(*) > 0
"""


PAYMENT_CHUNK_RANGES_SQL = _ranges_sql("payment", "payment_id", 1000)
MEMBER_CARD_NULLABLE_KEY_RANGES_SQL = _ranges_sql("member_card", "card_no", 1000)

PAYMENT_CHUNK_LABELS_SQL = """
SELECT payment_id,
       CASE WHEN payment_id IS NULL THEN -1
            ELSE greatest(row_number() OVER (PARTITION BY payment_id IS NULL ORDER BY payment_id) - 2, 0) // 1000
       END AS chunk_id
FROM payment
"""

CATALOG_SIZE_ESTIMATES_SQL = """
SELECT table_schema, table_name, engine, table_rows AS est_rows, data_length AS est_data_bytes,
       index_length AS est_index_bytes,
       CASE WHEN table_rows IS NULL THEN NULL WHEN table_rows = 0 THEN 0 ELSE table_rows // 1000 + 1 END AS est_chunks
FROM catalog_tables WHERE table_type = 'BASE TABLE'
"""

ALL_DATABASES_SELECTION_SQL = """
SELECT DISTINCT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema <> 'performance_schema'
  AND NOT (table_schema = 'mysql' AND table_name IN ('slow_log', 'general_log'))
"""

DATABASE_LIST_SELECTION_SQL = """
SELECT DISTINCT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema IN ('rentalshop', 'Reporting', 'mysql')
  AND NOT (table_schema = 'mysql' AND table_name IN ('slow_log', 'general_log'))
"""

TABLE_LIST_SELECTION_SQL = """
WITH listed(table_schema, table_name) AS (VALUES ('rentalshop', 'payment'), (' rentalshop', 'film'),
                                                 ('legacy', 'dotted.name'), ('Reporting', 'nothing'))
SELECT l.table_schema, l.table_name,
       EXISTS (SELECT 1 FROM catalog_tables c WHERE c.table_type = 'BASE TABLE'
               AND c.table_schema = l.table_schema AND c.table_name = l.table_name) AS found
FROM listed l
"""

COMBINED_SELECTION_SQL = """
SELECT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE' AND table_schema = 'rentalshop'
UNION
SELECT table_schema, table_name FROM catalog_tables
WHERE table_type = 'BASE TABLE'
  AND (table_schema, table_name) IN (('mysql', 'user'), ('rentalshop', 'film'), ('billing', 'nothing'))
"""

QUOTED_TABLE_NAMES_SQL = """
SELECT table_schema, table_name,
       '`' || replace(table_schema, '`', '``') || '`' AS quoted_schema,
       '`' || replace(table_name, '`', '``') || '`' AS quoted_table,
       '`' || replace(table_schema, '`', '``') || '`.`' || replace(table_name, '`', '``') || '`' AS full_name
FROM catalog_tables
"""

CATALOG_SPLIT_KEYS_SQL = """
WITH base AS (SELECT DISTINCT table_schema, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE'),
cols AS (SELECT c.*, lower(data_type) IN ('tinyint','smallint','mediumint','int','bigint','timestamp') AS cand
         FROM catalog_columns c JOIN base USING (table_schema, table_name)),
pri AS (SELECT table_schema, table_name, count(*) AS n_pri,
               max(CASE WHEN cand THEN column_name END) AS pri_col, max(CASE WHEN cand THEN data_type END) AS pri_type
        FROM cols WHERE column_key = 'PRI' GROUP BY ALL),
uni AS (SELECT table_schema, table_name, arg_min(column_name, ordinal_position) AS uni_col,
               arg_min(data_type, ordinal_position) AS uni_type
        FROM cols WHERE column_key = 'UNI' AND cand GROUP BY ALL)
SELECT b.table_schema, b.table_name,
       CASE WHEN p.n_pri = 1 AND p.pri_col IS NOT NULL THEN p.pri_col ELSE u.uni_col END AS split_key,
       CASE WHEN p.n_pri = 1 AND p.pri_col IS NOT NULL THEN p.pri_type ELSE u.uni_type END AS split_type,
       CASE WHEN p.n_pri = 1 AND p.pri_col IS NOT NULL THEN 'PRI' WHEN u.uni_col IS NOT NULL THEN 'UNI' END AS role
FROM base b LEFT JOIN pri p USING (table_schema, table_name) LEFT JOIN uni u USING (table_schema, table_name)
"""

PAYMENT_RANGE_SCAN_SQL = """
SELECT CASE WHEN payment_id BETWEEN -500 AND -1 THEN 0 WHEN payment_id BETWEEN 1000 AND 5000 THEN 1 ELSE 2 END
         AS range_id, *
FROM payment
WHERE payment_id BETWEEN -500 AND -1 OR payment_id BETWEEN 1000 AND 5000 OR payment_id >= 100000
"""

PAYMENT_SCAN_SQL = "SELECT * FROM payment"

AUDIT_TRAIL_SINGLE_CHUNK_SQL = "SELECT *, 1 AS chunk_id FROM audit_trail"

FILM_ESCAPED_SQL = """
SELECT * REPLACE (
  replace(replace(replace(replace(replace(title, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') AS title,
  replace(replace(replace(replace(replace(description, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') AS description,
  replace(replace(replace(replace(replace(rating, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') AS rating,
  replace(replace(replace(replace(replace(special_features, '\\', '\\\\'), '''', '\\'''), '"', '\\"'), chr(10), '\\n'), chr(13), '\\r') AS special_features)
FROM film
"""


def _dry_run_sql() -> str:
    keys = {"film": "film_id", "patron": "patron_id", "address": "address_id", "rental": "rental_id",
            "payment": "payment_id", "member_card": "card_no"}
    parts = []
    for t in TABLES:
        if t in keys:
            k = keys[t]
            parts.append(f"SELECT 'rentalshop' AS table_schema, '{t}' AS table_name, "
                         f"(CASE WHEN count({k}) = 0 THEN 0 ELSE greatest(1, ceil((count({k}) - 1) / 1000.0)) END "
                         f"+ CASE WHEN count(*) > count({k}) THEN 1 ELSE 0 END)::BIGINT AS n_chunks FROM {t}")
        else:
            parts.append(f"SELECT 'rentalshop', '{t}', (CASE WHEN count(*) > 0 THEN 1 ELSE 0 END)::BIGINT FROM {t}")
    return "\nUNION ALL\n".join(parts)


DRY_RUN_COUNTS_SQL = _dry_run_sql()

ORACLE_SQL = {
    "chunk_ranges": PAYMENT_CHUNK_RANGES_SQL,
    "chunk_ranges_null_keys": MEMBER_CARD_NULLABLE_KEY_RANGES_SQL,
    "assign_chunks": PAYMENT_CHUNK_LABELS_SQL,
    "table_stats_from_catalog": CATALOG_SIZE_ESTIMATES_SQL,
    "select_tables_all_databases": ALL_DATABASES_SELECTION_SQL,
    "select_tables_by_database": DATABASE_LIST_SELECTION_SQL,
    "select_tables_by_name_list": TABLE_LIST_SELECTION_SQL,
    "select_tables_combined": COMBINED_SELECTION_SQL,
    "quote_identifiers": QUOTED_TABLE_NAMES_SQL,
    "split_key_from_catalog": CATALOG_SPLIT_KEYS_SQL,
    "scan_key_ranges": PAYMENT_RANGE_SCAN_SQL,
    "scan_table": PAYMENT_SCAN_SQL,
    "assign_chunks_keyless": AUDIT_TRAIL_SINGLE_CHUNK_SQL,
    "escape_columns": FILM_ESCAPED_SQL,
    "dump_dry_run": DRY_RUN_COUNTS_SQL,
}
