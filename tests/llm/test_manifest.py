"""Merkle manifests against trees built level by level. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from chunkwise.llm import manifest

COLUMNS = ("doc_id", "source", "lang", "text")


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(leaves):
    out = [leaves]
    while len(out[-1]) > 1:
        out.append([_hash(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def _siblings(levels, i):
    out = []
    for row in levels[:-1]:
        run = i // 3 * 3
        out.append(("".join(row[run:i]), "".join(row[i + 1:run + 3])))
        i //= 3
    return out


def _expected(rows):
    """(doc_id, leaf) -> (subroot, root, proof), by hand."""
    def leaf(row):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_levels([d for _, d in sorted((r[0], leaf(r)) for r in rows if r[1] == s)]) for s in sources]
    top = _levels([t[-1][0] for t in trees])
    out = []
    for k, s in enumerate(sources):
        for i, (doc, digest) in enumerate(sorted((r[0], leaf(r)) for r in rows if r[1] == s)):
            out.append((doc, digest, trees[k][-1][0], top[-1][0], _siblings(trees[k], i) + _siblings(top, k)))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 2, 3, 4, 5, 8])
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([manifest.address(d, np.arange(3**d), levels) for d in range(levels)])
    assert sorted(places) == list(range(manifest.tree_size(levels)))


def test_subtrees_lie_together():
    """Below the upper two of four levels, each subtree of two levels is one stretch."""
    first = manifest.address(2, np.arange(9), 4)
    children = manifest.address(3, np.arange(27), 4).reshape(9, 3)
    assert first.tolist() == [4 + 4 * i for i in range(9)]
    assert (children == first[:, None] + [1, 2, 3]).all()


@pytest.mark.parametrize("block_rises", [1, 2, 7])
def test_proofs_equal_trees_built_by_hand(spark, block_rises):
    rows = [(i * 7 % 101, "hot", "en", f"text {i}\n") for i in range(101)]
    rows += [(i, None, None, None) for i in range(4)] + [(5, "", "de", ""), (6, "é", "fr", "ü🙂"), (6, "é", "fr", "ü🙂"), (-3, "z", "en", "x" * 70_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string")
    # Columns with the names that the operator uses inside must not disturb it.
    docs = docs.withColumn("leaf", manifest.row_digest(*[F.col(c) for c in COLUMNS])).withColumns({"tree": F.lit(1), "block": F.lit("b"), "place": F.lit(None)})
    proved = manifest.prove_rows(docs, "leaf", "source", "doc_id", block_rises)
    assert set(docs.columns) < set(proved.columns)
    got = proved.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "other", manifest.folded(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == _expected(rows)
    assert all(r.folded == r.root != r.other for r in got)


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "s", "d" * 64)], "id long, source string, digest string")
    row = manifest.prove_rows(one, "digest", "source", "id").first()
    assert (row.subroot, row.root, row.proof) == ("d" * 64, "d" * 64, [])
    assert manifest.prove_rows(one.where("id = 2"), "digest", "source", "id").collect() == []
