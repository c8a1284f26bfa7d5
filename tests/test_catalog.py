"""Table selection, split keys, types and quoting over small catalogs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chunkwise.functions.identifiers import quote_identifier, unquote_identifier
from chunkwise.sources.catalog import (
    parse_table_list,
    quote_identifiers,
    select_all_databases,
    select_databases,
    select_table_names,
    select_tables,
    spark_type_of,
    split_keys,
)

TABLES = [("sakila", "city", "BASE TABLE"), ("shop", "item", "BASE TABLE"), ("mysql", "user", "BASE TABLE"),
          ("mysql", "slow_log", "BASE TABLE"), ("mysql", "general_log", "BASE TABLE"),
          ("performance_schema", "threads", "BASE TABLE"), ("sakila", "film_list", "VIEW"),
          ("Reporting", "daily", "BASE TABLE"), ("reporting", "daily", "BASE TABLE"),
          ("legacy", "dotted.name", "BASE TABLE")]


@pytest.fixture
def tables(spark):
    return spark.createDataFrame(TABLES, "table_schema string, table_name string, table_type string")


def _names(df):
    return sorted((r.table_schema, r.table_name) for r in df.collect())


def test_all_databases(tables):
    assert _names(select_all_databases(tables)) == [
        ("Reporting", "daily"), ("legacy", "dotted.name"), ("mysql", "user"), ("reporting", "daily"),
        ("sakila", "city"), ("shop", "item")]


def test_databases_are_exact_and_untrimmed(tables):
    assert _names(select_databases(tables, "mysql")) == [("mysql", "user")]
    assert _names(select_databases(tables, "Reporting, sakila")) == [("Reporting", "daily")]


def test_named_tables(tables):
    got = sorted(tuple(r) for r in select_table_names(
        tables, "sakila.city,sakila.city,legacy.dotted.name,shop.none, shop.item").collect())
    assert got == [(" shop", "item", False), ("legacy", "dotted.name", True), ("sakila", "city", True),
                   ("shop", "none", False)]
    for bad in ("nodot", "schema.", ".table"):
        with pytest.raises(ValueError):
            parse_table_list(bad)


def test_union_of_databases_and_names(tables):
    got = _names(select_tables(tables, "sakila", "sakila.city,shop.item,shop.none"))
    assert got == [("sakila", "city"), ("shop", "item")]
    with pytest.raises(ValueError):
        select_tables(tables, None, "shop.none", require_found=True)


def test_split_key_rule(spark):
    tables = spark.createDataFrame([("d", t, "BASE TABLE") for t in
                                    ["city", "store", "store_no_pk", "film_actor", "strkey", "none", "mulonly"]],
                                   "table_schema string, table_name string, table_type string")
    cols = spark.createDataFrame([
        ("d", "city", "city_id", 1, "int", "PRI"), ("d", "city", "country_id", 2, "int", "MUL"),
        ("d", "store", "store_id", 1, "tinyint", "PRI"), ("d", "store", "manager", 2, "tinyint", "UNI"),
        ("d", "store_no_pk", "store_id", 1, "tinyint", ""), ("d", "store_no_pk", "manager", 2, "tinyint", "UNI"),
        ("d", "film_actor", "actor_id", 1, "int", "PRI"), ("d", "film_actor", "film_id", 2, "int", "PRI"),
        ("d", "strkey", "code", 1, "varchar", "PRI"), ("d", "strkey", "ts", 3, "timestamp", "UNI"),
        ("d", "strkey", "seq", 2, "bigint", "UNI"),
        ("d", "none", "a", 1, "int", ""), ("d", "mulonly", "a", 1, "int", "MUL"),
    ], "table_schema string, table_name string, column_name string, ordinal_position int, data_type string, "
       "column_key string")
    got = {r.table_name: (r.split_key, r.role) for r in split_keys(tables, cols).collect()}
    assert got == {"city": ("city_id", "PRI"), "store": ("store_id", "PRI"), "store_no_pk": ("manager", "UNI"),
                   "film_actor": (None, None), "strkey": ("seq", "UNI"), "none": (None, None),
                   "mulonly": (None, None)}


def test_spark_types(spark):
    cases = {"tinyint(1)": "boolean", "tinyint unsigned": "short", "TINYINT(4)": "byte", "smallint": "short",
             "smallint unsigned": "int", "mediumint": "int", "int(11)": "int", "int unsigned": "long",
             "bigint": "long", "bigint unsigned": "decimal(20,0)", "decimal(5,2)": "decimal(5,2)", "float": "float",
             "double": "double", "year": "short", "date": "date", "datetime(6)": "timestamp_ntz",
             "timestamp": "timestamp", "varchar(45)": "string", "enum('a','b')": "string",
             "set('x')": "string", "json": "string", "time": "string", "longtext": "string",
             "geometry": "binary", "blob": "binary", "varbinary(16)": "binary"}
    df = spark.createDataFrame(list(cases.items()), "t string, want string")
    got = {r.t: r.s for r in df.select("t", spark_type_of(F.col("t")).alias("s")).collect()}
    assert got == cases


def test_quoting_round_trips(tables, spark):
    odd = spark.createDataFrame([("a`b", "we`ird name", "BASE TABLE"), ("café", "select", "BASE TABLE")],
                                "table_schema string, table_name string, table_type string")
    for r in quote_identifiers(tables.unionByName(odd)).collect():
        assert unquote_identifier(r.quoted_schema) == r.table_schema
        assert unquote_identifier(r.quoted_table) == r.table_name
        assert r.full_name == r.quoted_schema + "." + r.quoted_table
    assert quote_identifier("a`b") == "`a``b`"
