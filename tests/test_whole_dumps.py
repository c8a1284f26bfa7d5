"""Whole dumps: many tables together, restored, compared, repeated, and with rows set aside. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chunkwise.operators.profile import cut_points, sketch_keys
from chunkwise.operators.reads import read_conditions, table_keys
from chunkwise.plans.ddl import definitions_from_catalog
from chunkwise.plans.manytables import refuse_shared_names
from chunkwise.plans.quarantine import dump_with_quarantine, unwritable_reason
from chunkwise.plans.repeated import RepeatedExport
from chunkwise.sinks.sqlfiles import DumpOptions, write_sql_dump
from chunkwise.sources.catalog import ServerCatalog
from chunkwise.sources.rowstore import RowStore
from chunkwise.spec import TableSpec

# Schema, table, columns as (name, type, key), split key.
TABLES = [
    ("shop", "item", [("id", "bigint", "PRI"), ("name", "varchar(20)", ""), ("price", "double", "")], "id"),
    ("Shop", "item", [("name", "varchar(20)", ""), ("id", "int", "UNI"), ("unknown", "text", "")], "id"),
    ("shop", "odd %20`x.y +é", [("at", "timestamp", "UNI"), ("name", "text", "")], "at"),
    ("shop", "log", [("name", "text", "")], None),
    ("shop", "empty", [("id", "bigint", "PRI")], "id"),
]


@pytest.fixture(scope="module")
def store(spark):
    tables = spark.createDataFrame([(s, t, "BASE TABLE", "InnoDB", None) for s, t, _, _ in TABLES],
                                   "table_schema string, table_name string, table_type string, engine string, table_collation string")
    columns = [(s, t, c, i + 1, kind.split("(")[0], kind, key, "NO" if key == "PRI" else "YES", "") for s, t, cols, _ in TABLES for i, (c, kind, key) in enumerate(cols)]
    columns = spark.createDataFrame(columns, "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
                                             "column_type string, column_key string, is_nullable string, extra string")
    draw = random.Random(2)
    names = ["a", "it's", None, "", "two\nlines", "é🙂"]
    rows = [("shop", "item", i, None, draw.choice(names), draw.random()) for i in draw.sample(range(-20, 900), 130)]
    rows += [("Shop", "item", i if i % 9 else None, None, draw.choice(names), None) for i in range(45)]
    rows += [("shop", TABLES[2][1], None, i, draw.choice(names), None) for i in range(25)]
    rows += [("shop", "log", None, None, "same", None)] * 33 + [("other", "item", 1, None, "not selected", None)]
    rows = spark.createDataFrame(rows, "table_schema string, table_name string, id long, n long, name string, price double")
    rows = rows.withColumn("at", F.timestamp_micros(F.col("n") * 1_000_001)).drop("n").repartition(4)
    return RowStore(rows, ServerCatalog(tables, columns))


def _specs(store):
    ddl = {(r.table_schema, r.table_name): r.create_statement for r in definitions_from_catalog(store.catalog.tables, store.catalog.columns).collect()}
    return [TableSpec(s, t, key, ddl[s, t]) for s, t, _, key in TABLES]


def _files(folder):
    out = {}
    for name in os.listdir(folder.removeprefix("file:")):
        path = os.path.join(folder.removeprefix("file:"), name)
        if os.path.isfile(path) and not name.startswith("."):
            with open(path, "rb") as f:
                out[name] = f.read()
    return out


def test_files_with_shared_names_are_refused():
    with pytest.raises(ValueError, match="share"):
        refuse_shared_names([TableSpec("a", "b.c"), TableSpec("a.b", "c")])


def test_each_row_fulfils_one_read_condition(spark):
    draw = random.Random(8)
    cases = {"ties": [draw.choice([-5, -4, 0, 3, 3, 3, 9]) for _ in range(300)] + [None] * 7, "gaps": draw.sample(range(10**6), 500),
             "one": [2**62], "nulls": [None, None], "low": [-9, -8]}
    frames = {t: spark.createDataFrame([(k,) for k in keys], "`my key` long") for t, keys in cases.items()}
    times = spark.createDataFrame([(i * 7,) for i in range(-20, 80)], "n long").select(F.timestamp_micros("n").alias("my key"))
    frames["times"] = times
    keys = None
    for t, df in frames.items():
        own = table_keys(df, "s", t, "my key").unionAll(table_keys(df, "s", f"{t}, no key", None))
        keys = own if keys is None else keys.unionAll(own)
    plan = read_conditions(keys, 8).collect()
    for t, df in frames.items():
        own = [r for r in plan if r.table_name == t]
        # The conditions are SQL, so Spark can judge them as a server would.
        hits = df.select(*[F.coalesce(F.expr(r.predicate), F.lit(False)).cast("int").alias(f"p{i}") for i, r in enumerate(own)]).collect()
        assert all(sum(h) == 1 for h in hits)
        assert [sum(col) for col in zip(*hits)] == [r.n_rows for r in own]
        alone, = [r for r in plan if r.table_name == f"{t}, no key"]
        assert (alone.slice_id, alone.predicate, alone.n_rows) == (0, None, df.count())
    for t, values in cases.items():
        real = sorted(k for k in values if k is not None)
        slices = Counter(real.index(k) * 8 // len(real) for k in real)
        assert {r.slice_id: r.n_rows for r in plan if r.table_name == t and r.slice_id >= 0} == slices


def test_rows_that_sql_cannot_hold_are_set_aside(spark, scratch):
    nan, inf = float("nan"), float("inf")
    rows = [(1, 1.0, [1.0]), (2, nan, None), (3, None, [2.0, inf]), (4, -inf, [nan]), (5, -0.0, []), (6, 6.0, None)]
    df = spark.createDataFrame(rows, "id long, v double, more array<double>")
    spec, opts = TableSpec("s", "t", "id"), DumpOptions(chunk_size=2, n_files=2)
    _, aside = dump_with_quarantine(df, spec, f"{scratch}/dump", f"{scratch}/aside", opts)
    assert {r.id: r.why for r in aside.withColumn("why", unwritable_reason(df.schema)).collect()} == {2: "nan", 3: "+infinity", 4: "-infinity"}
    write_sql_dump(df.where("id in (1, 5, 6)"), spec, f"{scratch}/sound", opts)
    assert _files(f"{scratch}/dump") == _files(f"{scratch}/sound")


class _Tables:
    def __init__(self, **tables):
        self.tables = tables

    def read(self, spark, schema, table):
        return self.tables[table]


def test_repeated_exports_leave_only_the_latest_files(spark, scratch):
    specs = [TableSpec("s", "a", "id"), TableSpec("s", "b", "id")]
    opts = DumpOptions(chunk_size=10, n_files=4)
    many, few = spark.range(100).toDF("id"), spark.range(12).toDF("id")
    nightly, dest = RepeatedExport(spark, f"{scratch}/nightly"), f"{scratch}/nightly"
    nightly.run(_Tables(a=many, b=many), specs, opts)
    first = _files(dest)
    foreign = f"{dest.removeprefix('file:')}/notes.txt"
    with open(foreign, "w") as f:
        f.write("not part of the dump")
    nightly.run(_Tables(a=few, b=few.where("id < 0")), specs, opts)
    once = RepeatedExport(spark, f"{scratch}/once")
    once.run(_Tables(a=few, b=few.where("id < 0")), specs, opts)
    assert _files(dest) == _files(f"{scratch}/once") | {"notes.txt": b"not part of the dump"}
    assert len(first) > len(_files(dest))
    # Another application does not touch what it has not written.
    with pytest.raises(FileExistsError):
        RepeatedExport(spark, dest).run(_Tables(a=few, b=few), specs, opts)


def test_a_stopped_replacement_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    spec, opts, dest = [TableSpec("s", "a", "id")], DumpOptions(chunk_size=10, n_files=4), f"{scratch}/nightly"
    nightly = RepeatedExport(spark, dest)
    nightly.run(_Tables(a=spark.range(100).toDF("id")), spec, opts)
    move, moved = nightly._fs.replace, []

    def stop_after_two(src, dst):
        if len(moved) == 2:
            raise InterruptedError("stopped")
        moved.append(dst)
        move(src, dst)

    few = _Tables(a=spark.range(33).toDF("id"))
    monkeypatch.setattr(nightly._fs, "replace", stop_after_two)
    with pytest.raises(InterruptedError):
        nightly.run(few, spec, opts)
    monkeypatch.setattr(nightly._fs, "replace", move)
    nightly.run(few, spec, opts)
    RepeatedExport(spark, f"{scratch}/once").run(few, spec, opts)
    assert _files(dest) == _files(f"{scratch}/once")


def test_key_surveys_cut_columns_into_equal_parts(spark):
    draw = random.Random(6)
    columns = {"few": [3], "ties": [draw.randint(0, 5) for _ in range(500)] + [None] * 9, "large": [2**60 + i for i in range(20_000)], "none": [None, None]}
    keys = spark.createDataFrame([(c, k) for c, values in columns.items() for k in values], "c string, key long").repartition(7)
    survey = sketch_keys(keys, ["c"]).withColumn("cuts", cut_points(F.col("sketch"), F.col("n_rows") - F.col("n_null"), 4)).collect()
    assert len(survey) == len(columns)
    for r in survey:
        real = sorted(k for k in columns[r.c] if k is not None)
        assert (r.n_rows, r.n_null) == (len(columns[r.c]), len(columns[r.c]) - len(real))
        assert (r.min_key, r.max_key, len(r.cuts)) == ((real[0], real[-1], 3) if real else (None, None, 0))
        for i, cut in enumerate(r.cuts, 1):
            assert sum(k < cut for k in real) <= (i / 4 + 0.01) * len(real) and sum(k <= cut for k in real) >= (i / 4 - 0.01) * len(real)
