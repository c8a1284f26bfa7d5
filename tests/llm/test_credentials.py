"""Secret scans against plain patterns on every text. All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from chunkwise.llm import credentials
from chunkwise.llm.jobs import secrets_in_documents
from chunkwise.storage import new_scratch_dir

WORDS = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "apikey", "api_key"))
ASSIGN = re.compile(rf"""({WORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

PARTS = ["password", "PassWd", "secret", "ſecret", "toKen", "toKen", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "ABCDEFGH1234", "abcdef0123456789",
         "short", "longer-value_1", "\n", "é", "🙂", "AKI", "pass", "word"]


def _plain(text):
    text = text or ""
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def _texts():
    draw = random.Random(11)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(1, 25))) for _ in range(4000)]
    return texts + [None, "", "a", "password: 'secret: abcdefghij'", "x" * 3_000_000 + " token=abcdefgh12", "token=abcdefgh12", "token=abcdefgh12"]


def test_spans_equal_plain_patterns():
    texts = _texts()
    got = credentials.Scanner(credentials.RULES[:3]).spans(pa.array(texts))
    assert got == [_plain(t) for t in texts]
    assert {kind for spans in got for kind, _, _ in spans} == {"assign", "access", "hex"}


def test_formats_of_services():
    # Made up, in the public formats of the services.
    made_up = {"github": "ghp_" + "a1B2" * 9, "slack": "xoxb-" + "1234567890" * 2, "google": "AIza" + "x" * 35, "pem": "-----BEGIN RSA PRIVATE KEY-----"}
    for kind, text in made_up.items():
        spans = credentials.Scanner(credentials.RULES).spans(pa.array([f"é {text} .", text[:-1]]))
        assert spans == [[(kind, 2, 2 + len(text))], []]


@pytest.mark.parametrize(("pattern", "clauses"), [
    ("abcd", [{frozenset({"abc", "bcd"})}]),
    ("ABC[0-9]+xyz", [{frozenset({"abc"})}, {frozenset({"xyz"})}]),
    ("(foo|barn)s?", [{frozenset({"foo"}), frozenset({"foo", "oos"}), frozenset({"bar", "arn"}), frozenset({"bar", "arn", "rns"})}]),
    ("(foo|ba)", []),
    ("(foo)*", []),
    ("a.b.c", []),
    (r"\bkey\b", [{frozenset({"key"})}]),
])
def test_trigram_queries(pattern, clauses):
    assert credentials.trigram_query(pattern) == [frozenset(c) for c in clauses]


def test_index_leaves_few_candidates():
    scanner = credentials.Scanner(credentials.RULES)
    texts = ["nothing here"] * 50 + ["AKIA"]
    data = b"".join(t.encode() for t in texts)
    starts = [0]
    for t in texts:
        starts.append(starts[-1] + len(t))
    held = scanner.index(np.frombuffer(data, np.uint8), np.array(starts))
    queries = {rule.kind: query for rule, _, query in scanner.rules}
    assert scanner.candidates(queries["access"], held).tolist() == [50]
    assert scanner.candidates(queries["assign"], held).tolist() == []
    assert len(scanner.candidates(queries["hex"], held)) == 51


def test_job(spark):
    texts = [t for t in _texts()[-407:] if t is None or len(t) < 1000]
    folder = new_scratch_dir(spark, "test")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    got = {r.doc_id: r for r in secrets_in_documents(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        spans = _plain(text)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        kinds = [k for k, _, _ in spans]
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == (kinds.count("assign"), kinds.count("access"), kinds.count("hex"))
        assert (got[i].base_sha256, got[i].spans) == (hashlib.sha256(listed.encode()).hexdigest(), listed)
    empty = new_scratch_dir(spark, "test")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{empty}/documents.parquet")
    assert secrets_in_documents(spark, empty).collect() == []
