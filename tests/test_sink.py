"""Dump files against exact expected text and a brute-force layout model."""

from __future__ import annotations

import gzip
import os
import random

import pytest
from pyspark.sql import functions as F

from chunkwise.sinks import sqlfiles
from chunkwise.sinks.joining import file_blocks, join_files
from chunkwise.sinks.sqlfiles import SESSION_PREAMBLE, DumpOptions, dump_table, file_parts, write_sql_dump
from chunkwise.spec import TableSpec
from chunkwise.storage import HadoopFS


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _read_files(folder: str) -> dict[str, bytes]:
    out = {}
    for name in sorted(os.listdir(_local(folder))):
        if name.startswith("."):
            continue
        with open(os.path.join(_local(folder), name), "rb") as fh:
            data = fh.read()
        out[name] = gzip.decompress(data) if name.endswith(".gz") else data
    return out


def test_documented_file(spark, scratch):
    df = spark.createDataFrame([(7, "x"), (1, "it's"), (3, ""), (2, None)], "id long, name string")
    write_sql_dump(df, TableSpec("shop", "item", "id"), scratch, DumpOptions(chunk_size=2, n_files=1))
    expected = (SESSION_PREAMBLE
                + "USE `shop`;\n-- Chunk 0 - from 0 to 3\nINSERT INTO `item` VALUES \n(1,'it\\'s'),\n(2,NULL),\n(3,'');\n"
                + "USE `shop`;\n-- Chunk 1 - from 4 to 0\nINSERT INTO `item` VALUES \n(7,'x');\n")
    assert _read_files(scratch) == {"shop.item-thread0.sql": expected.encode()}


def model_files(rows: list[tuple[int | None, str]], n: int, n_files: int, per_stmt: int, schema: str,
                table: str) -> dict[str, bytes]:
    """Expected data files, built row by row in Python."""
    def lit(v):
        if v is None:
            return "NULL"
        if isinstance(v, int):
            return str(v)
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"').replace("\n", "\\n").replace(
            "\r", "\\r") + "'"
    keyed = sorted(r for r in rows if r[0] is not None)
    chunks: dict[int, list] = {}
    for rank, r in enumerate(keyed):
        chunks.setdefault(max(rank - 1, 0) // n, []).append(r)
    his, los, prev = {}, {}, None
    for c in sorted(chunks):
        his[c] = keyed[(c + 1) * n][0] if (c + 1) * n < len(keyed) else None
        los[c] = min(0, keyed[0][0]) if c == 0 else prev + 1
        prev = his[c]
    nulls = [r for r in rows if r[0] is None]
    files: dict[int, str] = {}
    order = ([-1] if nulls else []) + sorted(chunks)
    for c in order:
        members = nulls if c == -1 else chunks[c]
        fid = c % n_files
        text = files.get(fid, SESSION_PREAMBLE)
        header = "-- Chunk -1 - rows with a null key" if c == -1 else \
            f"-- Chunk {c} - from {los[c]} to {his[c] if his[c] is not None else 0}"
        text += f"USE `{schema}`;\n{header}\n"
        size = per_stmt or len(members)
        for s in range(0, len(members), size):
            if s:
                text += "\n"
            text += f"INSERT INTO `{table}` VALUES \n"
            text += ",\n".join("(" + ",".join(lit(v) for v in m) + ")" for m in members[s:s + size]) + ";\n"
        files[fid] = text
    return {f"{schema}.{table}-thread{i}.sql": t.encode() for i, t in files.items()}


@pytest.mark.parametrize(("per_stmt", "per_part", "compress"), [(0, 1_000_000, False), (4, 1_000_000, False), (4, 20, False), (0, 1, True)])
def test_files_match_the_model(spark, scratch, per_stmt, per_part, compress):
    """Files are the same whether one task writes them or they are joined from many parts."""
    rng = random.Random(3)
    keys = rng.sample(range(-50, 5000), 230)
    # made-up text values with the characters that need escaping
    texts = ["plain", "it's", 'say "hi"', "back\\slash", "two\nlines\r", "", "NULL", "é中😀"]
    rows = [(k, rng.choice(texts)) for k in keys] + [(None, "no key")] + [(None, "other")] * 30
    df = spark.createDataFrame(rows, "id long, note string").repartition(5)
    opts = DumpOptions(chunk_size=10, n_files=3, rows_per_statement=per_stmt, rows_per_part=per_part, compress=compress)
    result = dump_table(df, TableSpec("shop", "notes", "id"), scratch, opts)
    null_rows = [r for r in rows if r[0] is None]
    got = {name.removesuffix(".gz"): data for name, data in _read_files(scratch).items()}
    want = model_files(rows, 10, 3, per_stmt, "shop", "notes")
    # the null-key chunk has no row order; compare it as a set of lines
    null_file = "shop.notes-thread2.sql"
    assert set(got) == set(want)
    for name in want:
        if name == null_file:
            assert sorted(got[name].split(b"\n")) == sorted(want[name].split(b"\n"))
        else:
            assert got[name] == want[name]
    assert result.facts["n_null"] == len(null_rows)
    summary = {r.file_name: (r.n_chunks, r.n_rows) for r in result.files.collect()}
    assert sum(v[1] for v in summary.values()) == len(rows)


def test_gzip_files_hold_the_same_bytes(spark, scratch):
    df = spark.createDataFrame([(i, f"row {i}") for i in range(300)], "id long, s string")
    plain, packed = scratch + "/plain", scratch + "/packed"
    write_sql_dump(df, TableSpec("s", "t", "id"), plain, DumpOptions(chunk_size=50, n_files=2))
    write_sql_dump(df, TableSpec("s", "t", "id"), packed, DumpOptions(chunk_size=50, n_files=2, compress=True,
                                                                     compress_level=9))
    a, b = _read_files(plain), _read_files(packed)
    assert {k + ".gz": v for k, v in a.items()} == b
    with pytest.raises(ValueError):
        write_sql_dump(df, TableSpec("s", "t", "id"), scratch + "/bad", DumpOptions(compress=True, compress_level=0))
    assert not HadoopFS(spark).exists(scratch + "/bad")


def test_files_do_not_depend_on_how_tables_are_joined(spark, scratch):
    df = spark.createDataFrame([(i * 3, f"row {i}") for i in range(500)], "id long, s string").repartition(6)
    spec, opts = TableSpec("s", "t", "id"), DumpOptions(chunk_size=5, n_files=3)
    write_sql_dump(df, spec, scratch + "/usual", opts)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        write_sql_dump(df, spec, scratch + "/shuffled", opts)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert _read_files(scratch + "/usual") == _read_files(scratch + "/shuffled")


def test_rows_without_a_key_are_written_by_several_tasks():
    facts = {"keyed": False, "n_rows": 95, "n_null": 0, "n_chunks": 1}
    assert file_parts(facts, 10, 4, 20)[0] == {1: [0, 1, 2, 3, 4]}
    facts = {"keyed": True, "n_rows": 95, "n_null": 40, "n_chunks": 7}
    parts = file_parts(facts, 10, 4, 20)[0]
    assert parts == {3: [0, 1, 5], 0: [2], 1: [3], 2: [4]}
    facts = {"keyed": True, "n_rows": 95, "n_null": 5, "n_chunks": 10}
    assert file_parts(facts, 10, 4, 20)[0] == {0: [0, 4], 1: [1], 2: [2], 3: [3]}


@pytest.mark.parametrize("per_part", [1_000_000, 30])
def test_keyless_table_is_one_chunk_of_bounded_statements(spark, scratch, per_part):
    rows = [(i % 7, "same") for i in range(95)]
    df = spark.createDataFrame(rows, "a long, b string").repartition(3)
    opts = DumpOptions(chunk_size=10, n_files=4, rows_per_statement=20, keyless="single-chunk", rows_per_part=per_part)
    write_sql_dump(df, TableSpec("s", "log", None), scratch, opts)
    files = _read_files(scratch)
    assert list(files) == ["s.log-thread1.sql"]
    text = files["s.log-thread1.sql"].decode()
    assert text.count("-- Single chunk on `s`.`log`") == 1
    assert text.count("INSERT INTO `log` VALUES") == 5
    tuples = [ln.rstrip(",;") for ln in text.split("\n") if ln.startswith("(")]
    assert sorted(tuples) == sorted(f"({a},'{b}')" for a, b in rows)


def test_restart_keeps_final_files_and_writes_the_rest(spark, scratch):
    df = spark.createDataFrame([(i, "v") for i in range(100)], "id long, s string")
    spec, opts = TableSpec("s", "t", "id"), DumpOptions(chunk_size=10, n_files=4)
    once = scratch + "/once"
    write_sql_dump(df, spec, once, opts)
    resumed = scratch + "/resumed"
    os.makedirs(_local(resumed))
    kept = "s.t-thread2.sql"
    with open(os.path.join(_local(resumed), kept), "wb") as fh:
        fh.write(_read_files(once)[kept])
    with pytest.raises(FileExistsError):
        write_sql_dump(df, spec, resumed, opts)
    dump_table(df, spec, resumed, opts, keep_final=True)
    assert _read_files(resumed) == _read_files(once)


def test_rendering_plan_stays_on_the_jvm(spark):
    df = spark.createDataFrame([(1, 2.5, "x")], "id long, v double, s string")
    from chunkwise.functions.literals import with_tuple_sql

    plan = with_tuple_sql(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert F is not None


def test_no_task_copies_a_whole_large_file(spark, scratch, monkeypatch):
    """Parts are joined block by block, and long rows make parts of fewer rows."""
    assert file_blocks([5, 0, 9, 2], 6) == [(0, [(0, 0, 5), (2, 0, 1)]), (6, [(2, 1, 6)]), (12, [(2, 7, 2), (3, 0, 2)])]
    sizes = []

    def joined(spark, parts, target):
        sizes.extend(n for _, n in parts)
        join_files(spark, parts, target, block_bytes=100_000)

    monkeypatch.setattr(sqlfiles, "join_files", joined)
    monkeypatch.setattr(sqlfiles, "PART_BYTES", 1_000_000)
    df = spark.range(60_000).selectExpr("id", "repeat(cast(id % 10 AS string), 100) AS s")
    write_sql_dump(df, TableSpec("s", "log", None), scratch, DumpOptions(n_files=2, keyless="single-chunk", rows_per_statement=1000))
    assert len(sizes) > 5 and max(sizes) < 1_200_000
    text = _read_files(scratch)["s.log-thread1.sql"].decode()
    assert len(text) == sum(sizes)
    rows = [line.rstrip(",;") for line in text.split("\n") if line.startswith("(")]
    assert sorted(rows) == sorted(f"({i},'{str(i % 10) * 100}')" for i in range(60_000))


def test_joined_text_is_written_in_full_only_once(spark, scratch, monkeypatch):
    """Parts of a plain file take little room until tasks unpack them into their places."""
    stored = []

    def joined(spark, parts, target):
        stored.extend(os.path.getsize(_local(path)) for path, _ in parts)
        join_files(spark, parts, target)

    monkeypatch.setattr(sqlfiles, "join_files", joined)
    df = spark.range(20_000).selectExpr("id", "concat('row ', id % 10) AS s")
    write_sql_dump(df, TableSpec("s", "t", "id"), scratch, DumpOptions(chunk_size=100, n_files=2, rows_per_part=3000))
    files = _read_files(scratch)
    assert len(stored) == 8 and sum(stored) < sum(map(len, files.values())) / 2
    rows = [line.rstrip(b",;") for text in files.values() for line in text.split(b"\n") if line.startswith(b"(")]
    assert sorted(rows) == sorted(b"(%d,'row %d')" % (i, i % 10) for i in range(20_000))
