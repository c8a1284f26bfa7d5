"""Identifier quoting for dump statements and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Wrap in backticks and double each inner backtick."""
    return "`" + name.replace("`", "``") + "`"


def unquote_identifier(quoted: str) -> str:
    if len(quoted) < 2 or quoted[0] != "`" or quoted[-1] != "`":
        raise ValueError(f"not a quoted identifier: {quoted!r}")
    return quoted[1:-1].replace("``", "`")


def full_name(schema: str, table: str) -> str:
    return quote_identifier(schema) + "." + quote_identifier(table)


def quote_identifier_col(col: Column) -> Column:
    """Column form of ``quote_identifier``."""
    return F.concat(F.lit("`"), F.replace(col, F.lit("`"), F.lit("``")), F.lit("`"))
