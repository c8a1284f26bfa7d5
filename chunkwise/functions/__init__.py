"""Column expressions: SQL literals and identifiers."""

from chunkwise.functions.identifiers import full_name, quote_identifier, quote_identifier_col, unquote_identifier
from chunkwise.functions.literals import (
    double_literal_frame,
    with_double_literals,
    with_tuple_sql,
    escape_sql,
    quote_sql,
    value_literal,
)

__all__ = [
    "double_literal_frame",
    "escape_sql",
    "full_name",
    "quote_identifier",
    "quote_identifier_col",
    "quote_sql",
    "unquote_identifier",
    "value_literal",
    "with_double_literals",
    "with_tuple_sql",
]
