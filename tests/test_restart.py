"""A stopped export continues with the rows it began with; a new one never keeps old files."""

import os

import pytest

import chunkwise.sinks.sqlfiles as sqlfiles
from chunkwise.operators.chunks import chunk_ranges
from chunkwise.plans.export import export_tables
from chunkwise.sinks.sqlfiles import DumpOptions
from chunkwise.spec import TableSpec
from chunkwise.storage import HadoopFS

SPECS = [TableSpec("shop", "item", "id"), TableSpec("shop", "log", None)]
OPTIONS = DumpOptions(chunk_size=10, n_files=4, keyless="single-chunk")


class Rows:
    """Two made-up tables with the given number of rows."""

    def __init__(self, n, word="old"):
        self.n, self.word = n, word

    def read(self, spark, schema, table):
        return spark.range(self.n).selectExpr("id", f"'{self.word}' as word").coalesce(1)


def files(folder):
    folder = folder.removeprefix("file:")
    return {n: open(os.path.join(folder, n), "rb").read() for n in os.listdir(folder) if not n.endswith(".crc")}


def test_new_rows_are_not_mixed_with_files_of_a_finished_export(spark, scratch):
    export_tables(spark, Rows(50), SPECS, scratch + "/out", OPTIONS)
    before = files(scratch + "/out")
    with pytest.raises(FileExistsError):
        export_tables(spark, Rows(80, "new"), SPECS, scratch + "/out", OPTIONS)
    assert files(scratch + "/out") == before


def test_a_stopped_export_continues_with_its_own_rows(spark, scratch, monkeypatch):
    move, moved = HadoopFS.rename, []

    def stop_at_third(self, src, dst):
        if len(moved) == 2:
            raise InterruptedError("stopped")
        moved.append(dst)
        move(self, src, dst)

    with monkeypatch.context() as m:
        m.setattr(HadoopFS, "rename", stop_at_third)
        with pytest.raises(InterruptedError):
            export_tables(spark, Rows(50), SPECS, scratch + "/out", OPTIONS)
    with pytest.raises(FileExistsError):
        export_tables(spark, Rows(50), SPECS, scratch + "/out", DumpOptions(chunk_size=20, n_files=4, keyless="single-chunk"))
    planned = []
    with monkeypatch.context() as m:
        m.setattr(sqlfiles, "chunk_ranges", lambda *args, **named: planned.append(args) or chunk_ranges(*args, **named))
        summary = export_tables(spark, Rows(80, "new"), SPECS, scratch + "/out", OPTIONS)
    assert len(planned) < len(SPECS)  # the table whose files were begun keeps its plan
    assert [r.n_rows for r in summary.collect()] == [50, 50]
    export_tables(spark, Rows(50), SPECS, scratch + "/whole", OPTIONS)
    assert files(scratch + "/out") == files(scratch + "/whole")
