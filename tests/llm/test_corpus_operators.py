"""Operators that compare documents with each other, against brute force. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.llm import neardup, ngram, repeats

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(9)
    words = [f"{a}{b}é"[: 2 + len(a)] for a in "the of and was for with".split() for b in "abcdefgh"]
    base = [" ".join(draw.choices(words, k=120)) for _ in range(12)]
    rows: list[str | None] = [None, "", " \n", "one two", "ONE two", "a" * 300, "a" * 170, *base, base[0], base[1].upper()]
    for i in range(60):  # near copies with a few words changed, and passages put into other texts
        own = draw.choice(base[:4]).split()
        for _ in range(draw.randint(0, 4)):
            own[draw.randrange(len(own))] = f"new{i}"
        rows.append(" ".join(own))
    rows += [f"start {i} {base[5][40:140 + i]} end {i}" for i in range(5)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, size int, pack string")


def test_repeated_passages_equal_brute_force(docs, texts):
    first: dict[bytes, int] = {}
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if first.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        assert [(s.start, s.end) for s in got[i].removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert bytes(got[i].kept) == bytes(c for c, g in zip(data, gone) if not g)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(docs, texts, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if root[a] < root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, similarity=percent / 100).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert neardup.near_duplicates(docs.limit(0)).count() == 0


def test_connected_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r.id: r.root for r in neardup.connected(chain).groupBy("id").agg(F.min("root").alias("root")).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_language_model_equals_its_formula(spark, docs, texts):
    model = ngram.learn(docs.where("doc_id % 3 > 0"))
    tokens = {i: WORD.findall((t or "").translate(LOWER)) + [None] for i, t in texts.items()}
    train = [tokens[i] for i in tokens if i % 3]
    count, pairs = Counter(w for t in train for w in t), Counter(p for t in train for p in zip([None, *t], t))
    follows, after = Counter(w for _, w in pairs), defaultdict(list)
    for (v, _), n in pairs.items():
        after[v].append(n)
    of_pairs, of_words = (ngram.discounts([sum(n == k for n in c.values()) for k in (1, 2, 3, 4)]) for c in (pairs, follows))
    spare = sum(of_words[min(n, 3)] for n in follows.values()) / len(pairs)

    def chance(v, w):
        alone = (follows[w] - of_words[min(follows[w], 3)]) / len(pairs) + spare / (len(count) + 1)
        if v not in after:
            return alone
        seen = max(pairs[v, w] - of_pairs[min(pairs[v, w], 3)], 0)
        return (seen + sum(of_pairs[min(n, 3)] for n in after[v]) * alone) / sum(after[v])

    assert sum(chance(None, w) for w in [*count, "unseen"]) == pytest.approx(1)
    for r in docs.select("doc_id", ngram.text_scores(spark, F.col("text"), model).alias("s")).collect():
        own = tokens[r.doc_id]
        assert (r.s.n_tokens, r.s.n_known) == (len(own), sum(count[w] > 0 for w in own))
        assert r.s.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip([None, *own], own)))
    empty = ngram.learn(docs.limit(0))
    assert docs.select(ngram.text_scores(spark, F.col("text"), empty).alias("s")).where("s.score > 0").count() == 0


def test_a_common_phrase_alone_is_not_sorted(monkeypatch):
    """Stretches around one phrase that go on differently share nothing; only those that do share a passage are sorted."""
    draw = random.Random(5)
    phrase = b"as everybody can see"
    letters = b"abcdefghijklmnopqrstuvwxyz "
    around = [[bytes(draw.choices(letters, k=60)) for _ in range(2)] for _ in range(300)]
    around[7] = [around[3][0], around[7][1]]
    around[9] = [around[9][0], around[4][1]]
    texts = [a + phrase + b for a, b in around]
    data, offsets = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    first, run, anchor = repeats.stretches(data, offsets)
    doc = np.searchsorted(offsets, first, side="right") - 1
    sorted_strings, whole = [], repeats.sorted_windows
    monkeypatch.setattr(repeats, "sorted_windows", lambda d, f, n: sorted_strings.append(len(f)) or whole(d, f, n))
    bits = repeats.verdicts(repeats.gathered(data, first, run + repeats.LENGTH - 1), run, anchor, doc)
    assert sum(sorted_strings) < 40
    got = {(int(d), int(f - offsets[d]) + i) for d, f, b in zip(doc, first, bits) for i in range(repeats.RUN) if int(b) >> i & 1}
    seen, want = {}, set()
    for d, text in enumerate(texts):
        for i in range(len(text) - repeats.LENGTH + 1):
            if seen.setdefault(text[i:i + repeats.LENGTH], d) < d:
                want.add((d, i))
    assert want and got == want
