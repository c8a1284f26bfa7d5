"""Jobs against their DuckDB oracle SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from chunkwise.jobs import rentalshop, shared

JOBS = {
    "chunk_ranges": rentalshop.payment_chunk_ranges,
    "chunk_ranges_null_keys": rentalshop.member_card_nullable_key_ranges,
    "assign_chunks": rentalshop.payment_chunk_labels,
    "table_stats_from_catalog": rentalshop.catalog_size_estimates,
    "select_tables_all_databases": rentalshop.all_databases_selection,
    "select_tables_by_database": rentalshop.database_list_selection,
    "select_tables_by_name_list": rentalshop.table_list_selection,
    "select_tables_combined": rentalshop.combined_selection,
    "quote_identifiers": rentalshop.quoted_table_names,
    "split_key_from_catalog": rentalshop.catalog_split_keys,
    "scan_key_ranges": rentalshop.payment_range_scan,
    "scan_table": rentalshop.payment_scan,
    "assign_chunks_keyless": rentalshop.audit_trail_single_chunk,
    "escape_columns": rentalshop.film_escaped,
    "dump_dry_run": rentalshop.dry_run_counts,
    "insert_statements_orders": shared.orders_statements,
    "chunk_counts": shared.shared_chunk_counts,
}
SQL = {**rentalshop.ORACLE_SQL, **shared.ORACLE_SQL}


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{data_root}/sf0.01/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle_sql(spark, duck, data_root, name):
    got = [tuple(_norm(v) for v in r) for r in JOBS[name](spark, f"{data_root}/sf0.01").collect()]
    want = [tuple(_norm(v) for v in r) for r in duck.execute(SQL[name]).fetchall()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
