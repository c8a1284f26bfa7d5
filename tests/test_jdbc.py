"""Parallel reads of a server, with a stand-in that answers Spark's JDBC reader from a local table. All rows are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from chunkwise.sources.tables import JdbcSource, read_source


@pytest.fixture
def server(spark, monkeypatch):
    """A table as a server holds it; ``reads`` notes the conditions of every read."""
    rows = spark.createDataFrame([(k, f"row {i}") for i, k in enumerate([*range(-30, 400, 7), *[5] * 40, None, None])], "`my key` long, note string")
    rows = rows.withColumn("at", F.timestamp_micros(F.col("my key") * 1_000_003)).cache()
    reads = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, predicates=None, properties=None):
        assert properties["sessionInitStatement"] == "SET time_zone = '+00:00'" and properties["user"] == "reader"
        reads.append(predicates)
        inner = re.fullmatch(r"\((SELECT .*) FROM `shop`\.`item`\) AS \w+", table)
        if inner:
            rows.createOrReplaceTempView("jdbc_item")
            return spark.sql(f"{inner[1]} FROM jdbc_item")
        assert table == "`shop`.`item`"
        out = rows.where(F.lit(predicates is None))
        for condition in predicates or []:
            out = out.unionAll(rows.where(condition))
        return out

    monkeypatch.setattr(DataFrameReader, "jdbc", jdbc)
    return JdbcSource("jdbc:mysql://example", {"user": "reader"}, n_slices=6), rows, reads


@pytest.mark.parametrize("key", ["my key", "at"])
def test_parallel_reads_fetch_every_row_once(spark, server, key):
    source, rows, reads = server
    got = read_source(source, spark, "shop", "item", key)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    sizes = [rows.where(p).count() for p in reads[-1]]
    # Six slices and the rows without a key; 41 equal keys stay together.
    assert 5 <= len(sizes) <= 7 and max(sizes) <= 41 + 104 // 6 + 1


def test_tables_without_a_key_are_read_at_once(spark, server):
    source, rows, reads = server
    assert read_source(source, spark, "shop", "item", None).count() == rows.count()
    assert reads == [None]


def test_given_ranges_are_read_in_key_order(spark, server):
    source, rows, reads = server
    got = [(r.range_id, r["my key"]) for r in source.read_ranges(spark, "shop", "item", "my key", [(0, -30, 0), (7, 300, None)]).collect()]
    assert got == [(0, k) for k in range(-30, 1, 7)] + [(7, k) for k in range(-30, 400, 7) if k >= 300]
    assert reads == [["`my key` BETWEEN -30 AND 0", "`my key` >= 300"]]
