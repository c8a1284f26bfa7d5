"""Dump the tables of a row store together.

Exporting hundreds of small tables one by one spends most time on starting
jobs. Here all their rows are rendered, ranked and written by a few jobs, into
the same files that an export of each table alone would write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chunkwise.functions.identifiers import full_name
from chunkwise.local import local_frame
from chunkwise.operators.chunks import n_chunks_exact
from chunkwise.operators.layout import chunk_header, with_statements
from chunkwise.operators.ranking import with_running_counts
from chunkwise.operators.statements import insert_prefix
from chunkwise.plans.export import SUMMARY_SCHEMA, enforce_keyless_policy
from chunkwise.sinks.sqlfiles import (
    DumpOptions,
    data_file_name,
    dumped_files,
    file_parts,
    first_chunk_of_file,
    join_parts,
    line_text,
    part_of_row,
    text_writer,
    use_line,
    write_definition_file,
)
from chunkwise.sources.rowstore import RowStore, with_table_tuples
from chunkwise.spec import NULL_CHUNK_ID, SINGLE_CHUNK_ID, TableSpec
from chunkwise.storage import HadoopFS, new_scratch_dir


def _ranked_rows(store: RowStore, specs: list[TableSpec], opts: DumpOptions) -> DataFrame:
    """Every row of the tables, rendered, with its rank among its table's rows that have a key or among those that have none."""
    spark = store.rows.sparkSession
    # One short row for each table of the server, all known to the driver already.
    known = local_frame(spark, [(i, s.schema, s.name, s.split_key) for i, s in enumerate(specs)],
                        "_table int, table_schema string, table_name string, _split string")
    tables = known.join(store.column_lists(), ["table_schema", "table_name"])
    rows = store.rows.join(F.broadcast(tables), ["table_schema", "table_name"])
    rendered = with_table_tuples(store, rows.withColumn("_key", store.key_value(F.col("_split"))), timestamp_precision=opts.timestamp_precision)
    slim = rendered.select("_table", "_key", F.col("_key").isNotNull().alias("_has_key"), "tuple_sql",
                           F.struct("_key", F.xxhash64("tuple_sql").alias("h")).alias("_order"))
    return with_running_counts(slim, ["_table", "_has_key"], "_order")


def _with_bounds(rows: DataFrame, size: int) -> DataFrame:
    """Add the key range of each chunk, ``_h_lo`` and ``_h_hi``, to the chunk's first row, which prints it."""
    # The key at rank c * size ends chunk c - 1, and chunk c begins after it.
    ends = rows.where(F.col("_has_key") & (F.col("_before") > 0) & (F.col("_before") % size == 0)).select(
        "_table", F.expr(f"_before div {size}").alias("m"), F.col("_key").alias("k"))
    sides = F.array(F.struct((F.col("m") - 1).alias("chunk_id"), F.lit(None).cast("long").alias("lo"), F.col("k").alias("hi")),
                    F.struct(F.col("m").alias("chunk_id"), (F.col("k") + 1).alias("lo"), F.lit(None).cast("long").alias("hi")))
    bounds = ends.select("_table", F.inline(sides)).groupBy("_table", "chunk_id").agg(F.max("lo").alias("_lo"), F.max("hi").alias("_h_hi"))
    prints = F.col("_has_key") & (F.col("_pos") == 0)
    lo = F.when(F.col("chunk_id") == 0, F.least(F.lit(0), F.col("_key"))).otherwise(F.col("_lo"))
    first = rows.where(prints).join(bounds, ["_table", "chunk_id"], "left").withColumn("_h_lo", lo).drop("_lo")
    return first.unionByName(rows.where(~prints), allowMissingColumns=True)


def export_row_store(store: RowStore, specs: list[TableSpec], dest: str, options: DumpOptions | None = None,
                     work_dir: str | None = None) -> DataFrame:
    """Dump all given tables of a row store into ``dest``; one summary row per table, empty ones included.

    The rows are read and rendered once, into the shared scratch folder, so
    counts, ranges and files describe the same state. Definition files hold
    each table's own statement. Files of these tables that are already in
    ``dest`` are an error, and so are two tables whose files would share a name.
    """
    spark = store.rows.sparkSession
    opts = (options or DumpOptions()).validated(spark)
    enforce_keyless_policy(specs, opts.keyless)
    fs, n = HadoopFS(spark), int(opts.n_files)
    refuse_shared_names(specs)
    present = dumped_files(spark, dest, specs)
    if present:
        raise FileExistsError(f"{dest} already holds {present[0]}; name a new folder")
    fs.mkdirs(dest)
    ranked = _ranked_rows(store, specs, opts)
    counts = {r["_table"]: r for r in ranked.groupBy("_table").agg(F.count(F.lit(1)).alias("rows"), F.count("_key").alias("keys")).collect()}
    facts, first_part, placed, parts_of = [], 0, [], {}
    for i, spec in enumerate(specs):
        rows, keys = (counts[i]["rows"], counts[i]["keys"]) if i in counts else (0, 0)
        keyed = spec.split_key is not None
        chunks = n_chunks_exact(keys, rows - keys, opts.chunk_size) if keyed else min(rows, 1)
        facts.append({"keyed": keyed, "n_rows": rows, "n_null": rows - keys if keyed else 0, "n_chunks": chunks})
        parts, numbers = file_parts(facts[-1], opts.chunk_size, n, opts.rows_per_part)
        parts_of[i] = {f: [first_part + p for p in own] for f, own in parts.items()}
        placed.append((i, keyed, facts[-1]["n_null"] > 0, first_part, *numbers, use_line(spec.schema), full_name(spec.schema, spec.name), insert_prefix(spec.name)))
        first_part += sum(map(len, parts.values()))
    tables = local_frame(spark, placed, "_table int, _keyed boolean, _nulls boolean, _first int, _full int, _files int, _rest int, _use string, _name string, _insert string")
    staging = new_scratch_dir(spark, "files", work_dir)
    if not fs.same_filesystem(staging, dest):
        staging = new_scratch_dir(spark, "files", dest)
    if first_part:
        tasks = min(first_part, max(spark.sparkContext.defaultParallelism, sum(f["n_rows"] for f in facts) // opts.rows_per_part))
        lines = _lines(ranked.join(F.broadcast(tables), "_table"), opts)
        ordered = lines.repartitionById(tasks, "part").sortWithinPartitions("part", "chunk_id", "_pos").select("part", "value")
        text_writer(ordered, opts).partitionBy("part").text(f"{staging}/parts")

    def publish(i: int) -> tuple:
        spec, f = specs[i], facts[i]
        if spec.ddl is None:
            raise ValueError(f"{spec.schema}.{spec.name} has no definition")
        write_definition_file(spark, spec, spec.ddl, dest, opts, work_dir, fs=fs)
        for file_id, own in parts_of[i].items():
            path = join_parts(fs, spark, f"{staging}/parts", own, f"{staging}/table{i}-file{file_id}", opts)
            fs.rename(path, f"{dest.rstrip('/')}/{data_file_name(spec.schema, spec.name, file_id, opts)}")
        return spec.schema, spec.name, spec.split_key, f["n_rows"], f["n_chunks"], _statements(f, opts), len(parts_of[i])

    try:
        with ThreadPoolExecutor(max_workers=8) as pool:
            summary = list(pool.map(publish, range(len(specs))))
    finally:
        if fs.exists(staging):
            fs.delete_own_dir(staging)
    return local_frame(spark, summary, SUMMARY_SCHEMA)


def refuse_shared_names(specs: list[TableSpec]) -> None:
    """Raise when the files of two tables would have the same names, such as ``b.c`` in ``a`` and ``c`` in ``a.b``."""
    seen: dict[str, TableSpec] = {}
    for s in specs:
        other = seen.setdefault(f"{s.schema}.{s.name}", s)
        if other != s:
            raise ValueError(f"the files of {full_name(other.schema, other.name)} and {full_name(s.schema, s.name)} would share their names")


def _statements(facts: dict, opts: DumpOptions) -> int:
    """INSERT statements of a table, by the size of its chunks."""
    size, per, keys = opts.chunk_size, opts.rows_per_statement, facts["n_rows"] - facts["n_null"]
    if not per or not facts["n_rows"]:
        return facts["n_chunks"]
    if not facts["keyed"]:
        return -(-facts["n_rows"] // per)
    chunks = facts["n_chunks"] - (facts["n_null"] > 0)
    whole = max(chunks - 2, 0) * -(-size // per)
    first, last = min(keys, size + 1), keys - 1 - (chunks - 1) * size if chunks > 1 else 0
    return -(-facts["n_null"] // per) + -(-first // per) + whole + -(-last // per)


def _lines(rows: DataFrame, opts: DumpOptions) -> DataFrame:
    """``(part, chunk_id, _pos, value)`` for each ranked row, joined with what is known of its table."""
    size, rank, keyed = opts.chunk_size, F.col("_before"), F.col("_has_key")
    chunk = F.when(keyed, F.floor(F.greatest(rank - 1, F.lit(0)) / size)).when(F.col("_keyed"), F.lit(NULL_CHUNK_ID)).otherwise(F.lit(SINGLE_CHUNK_ID))
    rows = rows.withColumn("chunk_id", chunk.cast("long"))
    c = F.col("chunk_id")
    rows = rows.withColumn("_pos", F.when(keyed & (c > 0), rank - c * size - 1).otherwise(rank))
    in_chunk = F.when(~keyed, F.col("_total")).when(c == 0, F.least(F.lit(size + 1), F.col("_total"))).otherwise(
        F.least(F.lit(size), F.col("_total") - c * size - 1))
    stmts = with_statements(_with_bounds(rows, size).withColumn("_chunk_rows", in_chunk), opts.rows_per_statement)
    header = chunk_header(c, F.col("_h_lo"), F.col("_h_hi"), F.col("_name"), F.col("_keyed"))
    value = line_text(opts, first_chunk_of_file(opts, F.col("_keyed"), F.col("_nulls")), F.col("_use"), header, F.col("_insert"))
    part = F.col("_first") + part_of_row(opts, F.col("_keyed"), F.col("_full"), F.col("_files"), F.col("_rest"))
    return stmts.select(part.alias("part"), "chunk_id", "_pos", value.alias("value"))
