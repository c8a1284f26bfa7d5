"""Ranked search against a score computed for every pair. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from chunkwise.llm import search
from chunkwise.llm.jobs import ranked_documents
from chunkwise.storage import new_scratch_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def _expected(docs, queries, wanted=10):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    n, all_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    texts = {}
    for q, text in queries:
        texts.setdefault(q, set()).update(_terms(text))
    out = []
    for q, terms in texts.items():
        found = []
        for doc, c in counts:
            score = 0
            for term in terms & set(c):
                df = sum(term in other for _, other in counts)
                long = 100 - 90 + 90 * sum(c.values()) * n // all_terms
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * c[term] // (1000 * c[term] + 8 * long))
            if score > 0:
                found.append((-score, doc))
        out += [(q, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(found)[:wanted])]
    return sorted(out, key=str)


def _rows(seed=5):
    draw = random.Random(seed)
    words = ["the", "The", "of", "Élan", "über", "x1", "中文", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(draw.choices(words, [30, 9, 20] + [1] * (len(words) - 3), k=draw.randint(1, 60)))) for i in range(300)]
    docs += [(1000 + i, "the same words w1 w2") for i in range(40)] + [(2000, None), (2001, ""), (2002, " .,-"), (2003, "w3 " * 30_000), (2004, "_w4_")]
    queries = [(i, " ".join(draw.choices(words, k=draw.randint(1, 12)))) for i in range(12)]
    return docs, queries + [(90, None), (91, ""), (92, "nowhere"), (93, "w1 w2"), (94, "THE"), (95, "w5"), (95, "w6 w5")]


def test_results_equal_a_score_for_every_pair(spark):
    docs, queries = _rows()
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    q = spark.createDataFrame(queries, "item_id long, text string")
    for wanted in (1, 10):
        assert sorted(map(tuple, search.search(d, q, wanted).collect()), key=str) == _expected(docs, queries, wanted)


def test_several_blocks_of_queries_and_text_ids(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 20)
    docs, queries = _rows(6)
    docs, queries = [(f"d{i}", t) for i, t in docs], [(f"q{i}", t) for i, t in queries]
    found = search.search(spark.createDataFrame(docs, "id string, body string"), spark.createDataFrame(queries, "q string, term string"),
                          3, "id", "body", "q", "term")
    assert found.columns == ["q", "rank", "id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs, queries, 3)


def test_no_documents_or_queries(spark):
    docs, queries = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(docs.where("doc_id = 2"), queries).collect() == []
    assert search.search(docs, queries.where("item_id = 2")).collect() == []


def test_only_hopeless_documents_are_dropped():
    scores = np.array([0, 5, 9, 7, 3, 7])
    assert search.may_still_win(scores, 0, 2).tolist() == [2, 3, 5]
    assert search.may_still_win(scores, 2, 2).tolist() == [1, 2, 3, 5]
    assert search.may_still_win(scores, 100, 2).tolist() == [1, 2, 3, 4, 5]


def test_job(spark):
    docs, queries = _rows(7)
    folder = new_scratch_dir(spark, "test")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(queries, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert sorted(map(tuple, ranked_documents(spark, folder).collect()), key=str) == _expected(docs, queries)
