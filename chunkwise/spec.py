"""Table descriptions and export options shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

KEYLESS_POLICIES = ("error", "single-chunk")

# Chunk numbers with a fixed meaning: the one chunk of a table without a split
# key, and the chunk holding rows whose split key is null.
SINGLE_CHUNK_ID = 1
NULL_CHUNK_ID = -1

DEFAULT_CHUNK_SIZE = 1000


class KeylessTableError(ValueError):
    """Raised when tables without a usable split key meet the 'error' policy."""

    def __init__(self, tables: list[tuple[str, str]]):
        self.tables = list(tables)
        names = ", ".join(f"{s}.{t}" for s, t in self.tables)
        super().__init__(f"tables without a usable split key (keyless policy 'error'): {names}")


@dataclass(frozen=True)
class TableSpec:
    """One table to export.

    ``split_key`` is the unique integer or timestamp column that cuts the
    table into chunks, or ``None`` for a keyless table. ``ddl`` is the
    server's ``CREATE TABLE`` text, written verbatim when given.
    ``primary_key`` is used only to derive DDL when ``ddl`` is missing.
    """

    schema: str
    name: str
    split_key: str | None = None
    ddl: str | None = None
    primary_key: tuple[str, ...] = ()


def check_keyless_policy(policy: str) -> str:
    if policy not in KEYLESS_POLICIES:
        raise ValueError(f"unknown keyless policy {policy!r}; expected one of {', '.join(KEYLESS_POLICIES)}")
    return policy


def check_chunk_size(chunk_size: int) -> int:
    if int(chunk_size) < 1:
        raise ValueError("chunk_size must be at least 1")
    return int(chunk_size)


def check_compress_level(level: int) -> int:
    if not isinstance(level, int) or not 1 <= level <= 9:
        raise ValueError("compression level must be an integer from 1 to 9")
    return level
