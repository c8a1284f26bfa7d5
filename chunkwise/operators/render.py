"""Table-level rendering: escaped text columns and SQL value tuples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chunkwise.functions.literals import col_ref, escape_sql, with_tuple_sql


def escape_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Escape every string column (or the given ones) for use inside quotes.

    Backslash, single quote, double quote, LF and CR are escaped; nulls stay
    null and all other columns are unchanged.
    """
    names = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({name: escape_sql(col_ref(name)) for name in names})


def render_rows(df: DataFrame, keep: list[str] | None = None, out: str = "tuple_sql",
                timestamp_precision: int = 6) -> DataFrame:
    """``keep`` columns plus ``out``, the row as the tuple an INSERT carries.

    All columns of ``df`` are rendered, in table order.
    """
    rendered = with_tuple_sql(df, out=out, timestamp_precision=timestamp_precision)
    return rendered.select(*[col_ref(k) for k in (keep or [])], out)
