"""Find passwords, keys and tokens that were left in texts.

Most rules can only match where certain three-character strings occur. For each
rule, a Boolean query of such trigrams is derived from its pattern. Texts are
indexed as they are read: for every trigram that some query asks for, which
texts of the slice hold it. Combining these lists gives the few candidates that
the pattern itself is tried on. A rule without mandatory trigrams, such as one
for long hexadecimal numbers, is tried on every text.
"""

from __future__ import annotations

import functools
import itertools
import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chunkwise.llm.words import slices

SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Strings that a part of a pattern may stand for before its trigrams are noted and a new part begins.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if ``group`` has ``least`` characters; matches do not overlap."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    # Public formats of widespread services' tokens, and private keys in PEM files.
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("pem", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)

#: All of the clauses must hold; a clause holds if all trigrams of one of its alternatives occur.
Query = list[frozenset[frozenset[str]]]


def _trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def _strings(part: tuple) -> set[str] | None:
    """All strings that a part of a parsed pattern matches, in lower case; None if they are too many."""
    kind, value = part
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        found = [_sequence(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[1] != op.MAXREPEAT and value[1] <= 8:
        once = _sequence(value[2])
        if once is not None and len(once) ** value[1] <= MOST_STRINGS:
            return {"".join(s) for n in range(value[0], value[1] + 1) for s in itertools.product(once, repeat=n)}
    return None


def _sequence(parts) -> set[str] | None:
    out = {""}
    for part in parts:
        own = _strings(part)
        if own is None or len(out) * len(own) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in own}
    return out


def trigram_query(pattern: str) -> Query:
    """What any text with a match must hold, as clauses of trigrams in lower case; none if nothing is sure."""
    clauses, strings = [], {""}

    def note() -> None:
        found = frozenset(map(_trigrams, strings))
        if all(found):
            clauses.append(found)

    for part in parser.parse(pattern):
        own = _strings(part)
        if own is not None and len(strings) * len(own) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            note()
            strings = own if own is not None and len(own) <= MOST_STRINGS else {""}
    note()
    return clauses


class Scanner:
    """Rules with their trigram queries, for whole batches of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0)), trigram_query(r.pattern)) for r in rules]
        asked = sorted({t for _, _, query in self.rules for clause in query for texts in clause for t in texts})
        self.number = {t: i for i, t in enumerate(asked)}
        self.known = np.zeros(1 << 24, np.int16)
        for t, i in self.number.items():
            self.known[int.from_bytes(t.encode("ascii"), "big")] = i + 1

    def index(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each trigram that a rule asks for, which texts hold it."""
        held = np.zeros((len(self.number), len(offsets) - 1), bool)
        if len(data) > 2:
            lower = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int32)
            found = self.known[lower[:-2] << 16 | lower[1:-1] << 8 | lower[2:]]
            at = np.flatnonzero(found)
            held[found[at] - 1, np.searchsorted(offsets, at, side="right") - 1] = True
        return held

    def candidates(self, query: Query, held: np.ndarray) -> np.ndarray:
        """The texts that may match, by the index."""
        texts = np.ones(held.shape[1], bool)
        for clause in query:
            texts &= np.logical_or.reduce([np.logical_and.reduce([held[self.number[t]] for t in all_of]) for all_of in clause])
        return np.flatnonzero(texts)

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of each text's matches, in characters, by start and then order of the rules."""
        out: list[list] = [[] for _ in range(len(texts))]
        for row, data, offsets in slices(texts):
            held, own = self.index(data, offsets), texts.slice(row, len(offsets) - 1).to_pylist()
            for order, (rule, pattern, query) in enumerate(self.rules):
                for i in self.candidates(query, held):
                    out[row + i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(own[i] or "")
                                     if len(m[rule.group]) >= rule.least]
        return [[(kind, start, end) for start, _, kind, end in sorted(found)] for found in out]


@functools.lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One index of the rules for each Python worker."""
    return Scanner(rules)


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets in each text: (kind, start, end), in characters, ``end`` exclusive.

    Whole texts are searched. Matches of one rule never overlap, those of
    different rules may. They are ordered by start, then by the order of the
    rules. Null and empty texts have none; equal texts give equal spans.
    """
    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        found = [[{"kind": k, "start": s, "end": e} for k, s, e in own] for own in _scanner(rules).spans(texts)]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return find(text)
