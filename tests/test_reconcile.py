"""Comparing a table with its dump. All rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from chunkwise.jobs import rentalshop
from chunkwise.jobs.rentalshop import compare_rows
from chunkwise.sinks.sqlfiles import write_sql_dump


def test_rows_compare_as_multisets_and_signed_zeros_differ(spark):
    schema = "`a.b` long, x double, t string"
    source = spark.createDataFrame([(1, 0.0, "a"), (1, 0.0, "a"), (2, -0.0, None), (3, None, "")], schema)
    dumped = spark.createDataFrame([(1, 0.0, "a"), (2, 0.0, None), (3, None, ""), (3, None, None)], schema)
    assert tuple(compare_rows(source, dumped).first()) == (4, 4, 2, 2)
    assert tuple(compare_rows(source, source).first()) == (4, 4, 0, 0)
    assert tuple(compare_rows(source.limit(0), source.limit(0)).first()) == (0, 0, 0, 0)


def test_plain_and_gzipped_dumps_are_compared_digit_by_digit(spark, data_root, monkeypatch):
    """Here the gzipped dump gets another zero than the plain one, made up for this test."""
    def write(df, spec, dest, opts):
        return write_sql_dump(df.withColumn("fx_rate", F.lit(-0.0 if opts.compress else 0.0)), spec, dest, opts)

    monkeypatch.setattr(rentalshop, "write_sql_dump", write)
    with pytest.raises(RuntimeError, match="different rows"):
        rentalshop.payment_restored(spark, f"{data_root}/sf0.001")
