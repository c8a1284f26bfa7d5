"""Write a table as SQL dump files, plain or gzipped.

Layout of a data file ``<schema>.<table>-thread<i>.sql``: the session
preamble once, then for each of its chunks in ascending order an optional
``USE`` line, the chunk's comment header, and its ``INSERT`` statement(s)
with tuples in key order. Chunk ``c`` goes to file ``pmod(c, n_files)``, so
each file is loadable on its own.

Execution: every rendered row becomes one text line carrying its own prefix
(preamble, header, statement opening) and suffix (``,`` or ``;``). A file is
made of parts of about ``PART_ROWS`` rows, fewer if they are long, cut between chunks, or anywhere
among rows without a key. Each part is sorted and written by a task of its own;
nothing is gathered per chunk or per file. Spark commits the parts into a
staging folder. They are joined in order, without another sort, and the file is
then renamed to its final name, so a final name only ever holds a complete file.
"""

from __future__ import annotations

import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chunkwise.local import local_frame
from chunkwise.functions.identifiers import full_name, quote_identifier
from chunkwise.functions.literals import with_tuple_sql
from chunkwise.functions.literals import col_ref
from chunkwise.operators.chunks import assign_chunks_by_ranges, chunk_ranges, n_chunks_exact, table_facts
from chunkwise.operators.ranking import key_order_value
from chunkwise.operators.layout import chunk_header, dense_positions, with_statements
from chunkwise.operators.statements import insert_prefix
from chunkwise.sinks.joining import join_files, unpacked_sizes
from chunkwise.spec import NULL_CHUNK_ID, SINGLE_CHUNK_ID, TableSpec, check_chunk_size, check_compress_level, check_keyless_policy
from chunkwise.storage import HadoopFS, glob_escape, new_scratch_dir

# Session settings at the top of every data file, one per line.
SESSION_PREAMBLE = (
    "SET NAMES utf8;\n"
    "SET GLOBAL MAX_ALLOWED_PACKET=1073741824;\n"
    "SET TIME_ZONE='+00:00';\n"
    "SET UNIQUE_CHECKS=0;\n"
    "SET FOREIGN_KEY_CHECKS=0;\n"
    "SET SQL_MODE='NO_AUTO_VALUE_ON_ZERO';\n"
)

# Hadoop's names for zlib levels 1 to 9.
_ZLIB_LEVEL_NAMES = {1: "BEST_SPEED", 2: "TWO", 3: "THREE", 4: "FOUR", 5: "FIVE", 6: "SIX", 7: "SEVEN",
                     8: "EIGHT", 9: "BEST_COMPRESSION"}

# Rows that one task writes, about; a larger file is joined from several parts.
PART_ROWS = 1_000_000
# Bytes that one task writes, about, where rows are long.
PART_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class DumpOptions:
    chunk_size: int = 1000
    n_files: int | None = None
    rows_per_statement: int = 0
    skip_use_database: bool = False
    add_drop_table: bool = False
    compress: bool = False
    compress_level: int = 1
    keyless: str = "error"
    timestamp_precision: int = 6
    preamble: str = SESSION_PREAMBLE
    rows_per_part: int = PART_ROWS

    def validated(self, spark: SparkSession) -> "DumpOptions":
        check_chunk_size(self.chunk_size)
        check_keyless_policy(self.keyless)
        if self.compress:
            check_compress_level(self.compress_level)
        if self.rows_per_statement < 0:
            raise ValueError("rows_per_statement must be 0 or positive")
        n_files = self.n_files or spark.sparkContext.defaultParallelism
        if n_files < 1:
            raise ValueError("n_files must be at least 1")
        if self.rows_per_part < 1:
            raise ValueError("rows_per_part must be at least 1")
        return replace(self, n_files=n_files)

    @property
    def suffix(self) -> str:
        return ".sql.gz" if self.compress else ".sql"


def data_file_name(schema: str, table: str, file_id: int, options: DumpOptions) -> str:
    return f"{schema}.{table}-thread{file_id}{options.suffix}"


def definition_file_name(schema: str, table: str, options: DumpOptions) -> str:
    return f"{schema}.{table}-definition{options.suffix}"


def use_line(schema: str) -> str:
    return f"USE {quote_identifier(schema)};\n"


def definition_text(spec: TableSpec, ddl: str, options: DumpOptions) -> str:
    """Definition file text: optional USE, session settings, optional DROP,
    then the CREATE statement verbatim."""
    parts = []
    if not options.skip_use_database:
        parts.append(use_line(spec.schema))
    parts.append("/*!40101 SET NAMES binary*/;\n")
    parts.append("/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n")
    if options.add_drop_table:
        parts.append(f"DROP TABLE IF EXISTS {quote_identifier(spec.name)};\n")
    parts.append(ddl + ";\n")
    return "".join(parts)


def dumped_files(spark: SparkSession, dest: str, specs: list[TableSpec]) -> list[str]:
    """Names of the data and definition files in ``dest`` that belong to one of the tables."""
    tables = {f"{s.schema}.{s.name}" for s in specs}
    names = [p.rsplit("/", 1)[-1] for p, _ in HadoopFS(spark).list_files(dest)]
    found = [(n, re.fullmatch(r"(.*)-(thread\d+|definition)\.sql(\.gz)?", n, re.DOTALL)) for n in names]
    return [n for n, m in found if m and m[1] in tables]


def write_definition_file(spark: SparkSession, spec: TableSpec, ddl: str, dest: str, options: DumpOptions,
                          work_dir: str | None = None, keep_final: bool = False, fs: HadoopFS | None = None) -> str:
    """Write and close ``<schema>.<table>-definition.sql[.gz]``. A file of that
    name is an error, or with ``keep_final`` the result of a stopped run."""
    path = f"{dest.rstrip('/')}/{definition_file_name(spec.schema, spec.name, options)}"
    fs = fs or HadoopFS(spark)
    if fs.exists(path):
        if keep_final:
            return path
        raise FileExistsError(path)
    fs.write_text(path, definition_text(spec, ddl, options), new_scratch_dir(spark, "definition", work_dir),
                  options.compress_level if options.compress else None)
    return path


@dataclass(frozen=True)
class DumpLines:
    """Rendered lines of one table, plus what the file layout needs.

    ``parts`` lists the parts of each file, in order.
    """

    lines: DataFrame
    facts: dict
    ranges: DataFrame | None
    parts: dict[int, list[int]]


def materialized_ranges(df: DataFrame, spec: TableSpec, opts: DumpOptions, facts: dict,
                        scratch: str | None = None) -> DataFrame:
    """The table's chunk ranges, computed once and cut from their lineage by
    writing them under ``scratch``; ranges that are already there are used."""
    spark = df.sparkSession
    if scratch is not None and HadoopFS(spark).exists(f"{scratch}/_SUCCESS"):
        return spark.read.parquet(scratch)
    ranges = chunk_ranges(df, spec.split_key, opts.chunk_size, opts.keyless, n_keys=facts.get("n_keys"))
    if scratch is None:
        return ranges
    ranges.write.parquet(scratch)
    return spark.read.parquet(scratch)


def dump_lines(df: DataFrame, spec: TableSpec, options: DumpOptions, facts: dict | None = None,
               scratch: str | None = None) -> DumpLines:
    """``(file_id, part, chunk_id, _wkey, _sortv, value)``: one text line per
    row, one partition per part.

    Chunk ids and their bounds come from the key-only chunk plan; rows are
    rendered before they are dealt to the parts; the position of a row inside
    its chunk comes from a window over the same partitioning, which needs no
    further exchange.
    """
    opts = options
    key = spec.split_key
    spark = df.sparkSession
    if key is None:
        check_keyless_policy(opts.keyless)
        if opts.keyless == "error":
            raise ValueError(f"{spec.schema}.{spec.name} has no split key and the keyless policy is 'error'")
    facts = dict(facts or table_facts(df, key))
    n = opts.chunk_size
    if facts["keyed"]:
        facts["n_chunks"] = n_chunks_exact(facts["n_keys"], facts["n_null"], n)
    else:
        facts["n_chunks"] = 1 if facts["n_rows"] else 0
    ranges = materialized_ranges(df, spec, opts, facts, scratch) if facts["n_rows"] else None
    if facts["keyed"]:
        kcol = col_ref(key)
        dtype = df.schema[key].dataType
        keyed = df.where(kcol.isNotNull())
        if ranges is not None and facts["n_keys"]:
            keyed = assign_chunks_by_ranges(keyed, key, ranges, bounds=("_h_lo", "_h_hi"))
        else:
            keyed = keyed.withColumns({c: F.lit(None).cast("long") for c in ("chunk_id", "_h_lo", "_h_hi")})
        rows = keyed.withColumns({"_sortv": key_order_value(kcol, dtype), "_wkey": F.lit(-1).cast("long"),
                                  "_pos": F.lit(None).cast("long")})
        if facts["n_null"]:
            nulls = dense_positions(df.where(kcol.isNull()))
            rows = rows.unionByName(nulls.withColumns({
                "chunk_id": F.lit(NULL_CHUNK_ID).cast("long"), "_sortv": F.col("_pos"), "_wkey": F.col("_pos")}), allowMissingColumns=True)
        c = F.col("chunk_id")
        n_keys = facts["n_keys"]
        chunk_rows = (F.when(c == NULL_CHUNK_ID, F.lit(facts["n_null"]))
                      .when(c == 0, F.least(F.lit(n + 1), F.lit(n_keys)))
                      .otherwise(F.least(F.lit(n), F.lit(n_keys) - c * n - 1)))
    else:
        rows = dense_positions(df).withColumns({"chunk_id": F.lit(SINGLE_CHUNK_ID).cast("long"),
                                                "_sortv": F.col("_pos"), "_wkey": F.col("_pos"),
                                                "_h_lo": F.lit(None).cast("long"), "_h_hi": F.lit(None).cast("long")})
        chunk_rows = F.lit(facts["n_rows"])
    n_files = int(opts.n_files)
    rendered = with_tuple_sql(rows, columns=df.columns, timestamp_precision=opts.timestamp_precision)
    parts, numbers = file_parts(facts, n, n_files, opts.rows_per_part)
    part = part_of_row(opts, F.lit(facts["keyed"]), *map(F.lit, numbers))
    slim = rendered.select(F.pmod(F.col("chunk_id"), F.lit(n_files)).cast("int").alias("file_id"), part.alias("part"), "chunk_id",
                           "_wkey", "_sortv", "_pos", "_h_lo", "_h_hi", "tuple_sql")
    by_part = slim.repartitionById(max(1, sum(map(len, parts.values()))), "part")
    w = Window.partitionBy("part", "chunk_id", "_wkey").orderBy("_sortv")
    laid = by_part.withColumn("_pos", F.coalesce(F.col("_pos"), F.row_number().over(w) - 1)).withColumn(
        "_chunk_rows", chunk_rows.cast("long"))
    stmts = with_statements(laid, opts.rows_per_statement)
    first_chunk = first_chunk_of_file(opts, F.lit(facts["keyed"]), F.lit(facts["n_null"] > 0))
    header = chunk_header(F.col("chunk_id"), F.col("_h_lo"), F.col("_h_hi"), full_name(spec.schema, spec.name), facts["keyed"])
    value = line_text(opts, first_chunk, F.lit(use_line(spec.schema)), header, F.lit(insert_prefix(spec.name)))
    lines = stmts.select("file_id", "part", "chunk_id", "_wkey", "_sortv", value.alias("value"))
    return DumpLines(lines, facts, ranges, parts)


def first_chunk_of_file(opts: DumpOptions, keyed: Column, has_null: Column) -> Column:
    """The chunk with which a row's file begins."""
    file_id = F.pmod(F.col("chunk_id"), F.lit(opts.n_files))
    return F.when(~keyed, F.col("chunk_id")).when(has_null & (file_id == opts.n_files - 1), F.lit(NULL_CHUNK_ID)).otherwise(file_id)


def line_text(opts: DumpOptions, first_chunk: Column, use: Column, header: Column, insert: Column) -> Column:
    """A rendered row as a line of its file, with all that stands before and after it there."""
    chunk_open = F.concat(F.lit("") if opts.skip_use_database else use, header, F.lit("\n"))
    stmt_open = F.concat(F.when(F.col("stmt_id") > 0, F.lit("\n")).otherwise(F.lit("")), insert)
    return F.concat(
        F.when(F.col("_first_in_chunk") & (F.col("chunk_id") == first_chunk), F.lit(opts.preamble)).otherwise(F.lit("")),
        F.when(F.col("_first_in_chunk"), chunk_open).otherwise(F.lit("")),
        F.when(F.col("_first_in_stmt"), stmt_open).otherwise(F.lit("")),
        F.col("tuple_sql"),
        F.when(F.col("_last_in_stmt"), F.lit(";")).otherwise(F.lit(",")),
    )


def file_parts(facts: dict, chunk_size: int, n_files: int, part_rows: int) -> tuple[dict[int, list[int]], tuple[int, int, int]]:
    """The parts of each file, in order, and the numbers by which ``part_of_row`` finds a row's part.

    Rows without a key come first in their file, cut by position; what is left
    of them shares a part with the file's first chunks. Each part of a file
    holds as many chunks as ``part_rows`` rows fill.
    """
    unkeyed = facts["n_null"] if facts["keyed"] else facts["n_rows"]
    unkeyed_file = (NULL_CHUNK_ID if facts["keyed"] else SINGLE_CHUNK_ID) % n_files
    full = unkeyed // part_rows
    chunks = facts["n_chunks"] - (1 if unkeyed else 0)
    files, together = min(chunks, n_files), max(1, part_rows // chunk_size)
    parts = {i: [full + i + files * p for p in range(math.ceil(math.ceil((chunks - i) / n_files) / together))] for i in range(files)}
    rest = full + unkeyed_file if unkeyed_file < files else full + sum(map(len, parts.values()))
    if unkeyed:
        parts[unkeyed_file] = [*range(full), *parts.get(unkeyed_file, [rest] if unkeyed % part_rows else [])]
    return parts, (full, files, rest)


def part_of_row(opts: DumpOptions, keyed: Column, full: Column, files: Column, rest: Column) -> Column:
    """The part that holds a row with ``chunk_id`` and, without a key, ``_pos``."""
    c, together = F.col("chunk_id"), max(1, opts.rows_per_part // opts.chunk_size)
    in_file = F.floor(F.floor(c / opts.n_files) / together)
    own = F.floor(F.col("_pos") / opts.rows_per_part)
    return F.when(keyed & (c >= 0), full + c % opts.n_files + files * in_file).when(own >= full, rest).otherwise(own).cast("int")


def part_rows(df: DataFrame, n_rows: int, opts: DumpOptions) -> int:
    """Rows of a part, at most ``rows_per_part``, so that a part of average rows has about ``PART_BYTES``."""
    long = [f for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType))]
    if not long or n_rows <= opts.chunk_size:
        return opts.rows_per_part
    sizes = [F.octet_length(col_ref(f.name) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.to_json(F.struct(col_ref(f.name)))) for f in long]
    total = df.agg(F.sum(sum((F.coalesce(s, F.lit(0)).cast("long") for s in sizes), F.lit(0)))).first()[0] or 0
    return max(1, min(opts.rows_per_part, PART_BYTES * n_rows // (total + 20 * n_rows * len(df.columns))))


@dataclass(frozen=True)
class DumpResult:
    files: DataFrame
    facts: dict
    ranges: DataFrame | None
    n_statements: int


def write_sql_dump(df: DataFrame, spec: TableSpec, dest: str, options: DumpOptions | None = None,
                   work_dir: str | None = None) -> DataFrame:
    """Write one table's data files into ``dest``; return per file
    ``(file_name, n_chunks, n_rows, n_bytes)``. See ``dump_table``."""
    return dump_table(df, spec, dest, options, work_dir).files


def dump_table(df: DataFrame, spec: TableSpec, dest: str, options: DumpOptions | None = None,
               work_dir: str | None = None, keep_final: bool = False, plans: str | None = None) -> DumpResult:
    """Write one table's data files into ``dest``; return per file
    ``(file_name, n_chunks, n_rows, n_bytes)``.

    The chunk plan is saved for the time of the dump. With ``plans``, a folder
    for this table's plan alone, it stays there, and a restart reads it.

    Data files of the table that are already there are an error. With
    ``keep_final`` they count as complete results of a stopped run with the
    same rows and options, and only the missing files are written. ``df``
    should be a deterministic scan, such as a snapshot copy.
    """
    spark = df.sparkSession
    opts = (options or DumpOptions()).validated(spark)
    fs = HadoopFS(spark)
    present = [] if keep_final else [n for n in dumped_files(spark, dest, [spec]) if "-definition.sql" not in n]
    if present:
        raise FileExistsError(f"{dest} already holds {present[0]}; name a new folder")
    fs.mkdirs(dest)
    facts = table_facts(df, spec.split_key)
    saved = [d for d in fs.list_dirs(plans) if fs.exists(f"{d}/_SUCCESS")] if plans else []
    plan_dir = saved[0] if saved else new_scratch_dir(spark, "plan", plans or work_dir)
    try:
        return _dump_table(df, spec, dest, opts, work_dir, facts, plan_dir)
    finally:
        if not plans and fs.exists(plan_dir):
            fs.delete_own_dir(plan_dir)


def _dump_table(df, spec, dest, opts, work_dir, facts, plan_dir) -> DumpResult:
    spark = df.sparkSession
    fs = HadoopFS(spark)
    opts = replace(opts, rows_per_part=part_rows(df, facts["n_rows"], opts))
    built = dump_lines(df, spec, opts, facts, plan_dir)
    expected = sorted(built.parts)
    final = {i: f"{dest.rstrip('/')}/{data_file_name(spec.schema, spec.name, i, opts)}" for i in expected}
    missing = [i for i in expected if not fs.exists(final[i])]
    if missing:
        staging = new_scratch_dir(spark, "files", work_dir)
        if not fs.same_filesystem(staging, dest):
            staging = new_scratch_dir(spark, "files", dest)
        lines = built.lines
        if len(missing) < len(expected):
            lines = lines.where(F.col("file_id").isin(missing))
        ordered = lines.sortWithinPartitions("part", "chunk_id", "_wkey", "_sortv")
        stored = part_options(fs, staging, [built.parts[i] for i in missing], opts)
        text_writer(ordered.select("part", "value"), stored).partitionBy("part").text(f"{staging}/parts")
        try:
            with ThreadPoolExecutor(max_workers=8) as pool:
                whole = list(pool.map(lambda i: join_parts(fs, spark, f"{staging}/parts", built.parts[i], f"{staging}/file{i}", opts), missing))
            for i, path in zip(missing, whole):
                fs.rename(path, final[i])
        finally:
            fs.delete_own_dir(staging)
    files = file_summary(spark, built, spec, opts, {i: final[i] for i in expected})
    files = local_frame(spark, files.collect(), files.schema)
    return DumpResult(files, built.facts, built.ranges, statement_count(built, opts))


def text_writer(lines: DataFrame, opts: DumpOptions) -> DataFrameWriter:
    writer = lines.write.option("maxRecordsPerFile", 0)
    if not opts.compress:
        return writer.option("compression", "none")
    return writer.option("compression", "gzip").option("zlib.compress.level", _ZLIB_LEVEL_NAMES[opts.compress_level])


def written_file(fs: HadoopFS, folder: str) -> str:
    """The one file that a task has written into ``folder``."""
    files = [p for p, _ in fs.list_files(folder) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(files) != 1:
        raise RuntimeError(f"expected one written file in {folder}, found {len(files)}")
    return files[0]


def part_options(fs: HadoopFS, staging: str, files: list[list[int]], opts: DumpOptions) -> DumpOptions:
    """How the parts of ``files`` are stored: gzipped where tasks copy them into whole files anyway, so that less is written twice."""
    copied = fs.qualify(staging).startswith("file:") and any(len(parts) > 1 for parts in files)
    return replace(opts, compress=True, compress_level=1) if copied and not opts.compress else opts


def join_parts(fs: HadoopFS, spark: SparkSession, staging: str, parts: list[int], folder: str, opts: DumpOptions) -> str:
    """Path of a whole file made of ``parts``.

    HDFS joins them itself. On local and mounted disks, many tasks copy them
    into their places in a file in ``folder``. Elsewhere, such as in object
    stores, one task copies line by line.
    """
    paths = [written_file(fs, f"{staging}/part={p}") for p in parts]
    packed = paths[0].endswith(".gz") and not opts.compress
    if not packed and (len(paths) == 1 or fs.concat(paths)):
        return paths[0]
    if fs.qualify(folder).startswith("file:"):
        fs.mkdirs(folder)
        sizes = unpacked_sizes(spark, paths) if packed else [fs.length(p) for p in paths]
        join_files(spark, list(zip(paths, sizes)), f"{folder}/whole{opts.suffix}")
        return f"{folder}/whole{opts.suffix}"
    lines = [spark.read.text(glob_escape(p), lineSep="\n") for p in paths]
    text_writer(reduce(DataFrame.unionAll, lines).coalesce(1), opts).text(folder)
    return written_file(fs, folder)


def statement_count(built: DumpLines, opts: DumpOptions) -> int:
    """INSERT statements written: one per chunk, or ``ceil(rows / R)`` per
    chunk with ``rows_per_statement = R``."""
    if not built.facts["n_rows"]:
        return 0
    r = opts.rows_per_statement
    if built.ranges is None:
        return 0
    if r == 0:
        return int(built.facts["n_chunks"])
    return int(built.ranges.agg(F.sum(F.ceil(F.col("n_rows") / F.lit(r)))).first()[0] or 0)


def file_summary(spark: SparkSession, built: DumpLines, spec: TableSpec, opts: DumpOptions,
                 paths: dict[int, str]) -> DataFrame:
    """Per data file: ``file_name, n_chunks, n_rows, n_bytes``; chunk and row
    counts come from the chunk table, sizes from the file system."""
    fs = HadoopFS(spark)
    sizes = local_frame(spark, [(i, paths[i].rsplit("/", 1)[-1], fs.length(paths[i])) for i in sorted(paths)]
                                  or [(0, "", 0)], "file_id int, file_name string, n_bytes long")
    if not paths:
        sizes = sizes.where(F.lit(False))
    n_files = int(opts.n_files)
    if built.ranges is not None and built.facts["keyed"]:
        per_file = built.ranges.groupBy(F.pmod(F.col("chunk_id"), F.lit(n_files)).cast("int").alias("file_id")).agg(
            F.count(F.lit(1)).alias("n_chunks"), F.sum("n_rows").alias("n_rows"))
    else:
        n = built.facts["n_rows"]
        per_file = local_frame(spark, [(1 % n_files, 1 if n else 0, n)], "file_id int, n_chunks long, n_rows long")
    return sizes.join(per_file, on="file_id", how="left").select(
        "file_name", F.col("n_chunks").cast("long"), F.col("n_rows").cast("long"), "n_bytes")
