"""Whole jobs over the given tables: exports, definitions and statements."""

from __future__ import annotations

import hashlib

import duckdb
from pyspark.sql import functions as F

from chunkwise.jobs import rentalshop, shared


def test_orders_statements_first_chunk(spark, data_root):
    rows = shared.orders_statements(spark, f"{data_root}/sf0.01").orderBy("chunk_id").collect()
    assert len(rows) == 15
    assert (rows[0].header, rows[0].n_rows) == ("-- Chunk 0 - from 0 to 1000", 1001)
    assert hashlib.md5(rows[0].sql.encode()).hexdigest() == "db2c7d328c5f556835563e452a98c97c"
    assert (rows[-1].header, rows[-1].n_rows) == ("-- Chunk 14 - from 14001 to 0", 999)


def test_definition_files_hold_the_ddl_verbatim(spark, data_root):
    got = {r.table_name: r.content for r in rentalshop.definition_files(spark, f"{data_root}/sf0.001").collect()}
    con = duckdb.connect()
    ddl = dict(con.execute(
        f"SELECT table_name, create_statement FROM '{data_root}/sf0.001/catalog_ddl.parquet' "
        "WHERE table_schema = 'rentalshop'").fetchall())
    assert set(got) == set(rentalshop.TABLES)
    for name, content in got.items():
        assert content == ("USE `rentalshop`;\n/*!40101 SET NAMES binary*/;\n/*!40014 SET FOREIGN_KEY_CHECKS=0*/;\n"
                           f"DROP TABLE IF EXISTS `{name}`;\n{ddl[name]};\n")


def test_keyless_tables_are_refused_and_named(spark, data_root):
    got = sorted(tuple(r) for r in rentalshop.keyless_tables_refused(spark, f"{data_root}/sf0.001").collect())
    assert got == [("rentalshop", "audit_trail"), ("rentalshop", "film_cast")]


def test_export_summary_counts_every_row(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = {r.table_name: r for r in rentalshop.database_export(spark, folder).collect()}
    dry = {r.table_name: r.n_chunks for r in rentalshop.dry_run_counts(spark, folder).collect()}
    for t in rentalshop.TABLES:
        n = spark.read.parquet(f"{folder}/{t}.parquet").count()
        assert summary[t].n_rows == n
        assert summary[t].n_chunks == dry[t]
    assert summary["film_cast"].split_key is None and summary["film_cast"].n_files == (1 if dry["film_cast"] else 0)


def test_reconcile_finds_no_difference(spark, data_root):
    rows = rentalshop.dump_reconciliation(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == len(rentalshop.TABLES)
    for r in rows:
        assert (r.n_missing, r.n_extra, r.n_definition_files) == (0, 0, 1)
        assert r.n_rows_source == r.n_rows_dumped
    assert F is not None
