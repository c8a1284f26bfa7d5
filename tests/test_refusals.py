"""Tables that a dump cannot hold faithfully are refused before any file is written. All rows are made up for the tests."""

import os

import pytest

from chunkwise.operators.profile import find_unrenderable_values
from chunkwise.plans.export import export_tables
from chunkwise.sinks.sqlfiles import DumpOptions
from chunkwise.sources.catalog import ServerCatalog
from chunkwise.spec import TableSpec

NUMBERS = ("select * from values (1L, double('NaN'), array(1D, double('-Infinity'))), (2L, 1.5D, array(double('NaN'))), "
           "(3L, double('Infinity'), null), (4L, null, array()) as t(id, ratio, parts)")


class Query:
    """One table, given as SQL."""

    def __init__(self, sql):
        self.sql = sql

    def read(self, spark, schema, table):
        return spark.sql(self.sql)


def written(folder):
    folder = folder.removeprefix("file:")
    return [n for n in os.listdir(folder) if n.endswith((".sql", ".gz"))] if os.path.isdir(folder) else []


def test_unrenderable_values_are_named(spark):
    found = {(r.key_value, r.column_name, r.reason) for r in find_unrenderable_values(spark.sql(NUMBERS), "t", "id").collect()}
    assert found == {("1", "ratio", "nan"), ("1", "parts", "-infinity"), ("2", "parts", "nan"), ("3", "ratio", "+infinity")}


def test_tables_with_unrenderable_values_are_refused(spark, scratch):
    with pytest.raises(ValueError, match=r"t\.parts \(2 values\), t\.ratio \(2 values\)"):
        export_tables(spark, Query(NUMBERS), [TableSpec("shop", "t", "id")], scratch + "/out", DumpOptions())
    assert written(scratch + "/out") == []


@pytest.mark.parametrize("sql, fits", [
    ("select id, 'x' as name from range(3)", True),
    ("select id, cast(null as string) as name from range(3)", False),
    ("select id, 1 as name from range(3)", False),
    ("select 'x' as name, id from range(3)", False),
    ("select id from range(3)", False)])
def test_tables_that_differ_from_the_catalog_are_refused(spark, scratch, sql, fits):
    tables = spark.sql("select 'shop' as table_schema, 't' as table_name, 'BASE TABLE' as table_type")
    columns = spark.sql("""select 'shop' as table_schema, 't' as table_name, * from values
        ('id', 1, 'bigint', 'bigint', 'PRI', 'NO', ''), ('name', 2, 'varchar', 'varchar(9)', '', 'NO', '')
        as c(column_name, ordinal_position, data_type, column_type, column_key, is_nullable, extra)""")
    catalog = ServerCatalog(tables, columns, None)
    run = lambda: export_tables(spark, Query(sql), [TableSpec("shop", "t", "id")], scratch + "/out", DumpOptions(), catalog=catalog)
    if fits:
        assert run().first().n_rows == 3
    else:
        with pytest.raises(ValueError, match="do not match their catalog definition"):
            run()
        assert written(scratch + "/out") == []
