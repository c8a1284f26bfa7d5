"""The stages of the corpus pipeline, one by one and together. All documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from chunkwise.storage import new_scratch_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, left_text string, row int"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), f"own {i}", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    draw = random.Random(12)
    words = [f"{a}{b}" for a in "ka lo mi ne pu ra".split() for b in "sten tor vik dal berg".split()]

    def prose(n):
        return " ".join(draw.choices(words, k=n))

    # "vile" and "scum" stand for insults.
    texts = [(i, prose(60) + (" you vile scum" if i % 4 == 0 else "")) for i in range(200)]
    passage, item = prose(40), prose(30)
    texts += [(300, texts[1][1]), (301, f"{prose(40)} {passage} end"), (302, f"{prose(40)} {passage} {prose(30)}"), (303, f"{prose(30)} {item} {prose(30)}"),
              (304, None), (305, ""), (None, prose(50)), (306, "é� " + prose(30))]
    out = new_scratch_dir(spark, "test")
    _docs(spark, texts).write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{out}/benchmark.parquet")
    return out, dict(texts), passage


def _ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_each_stage_decides(spark, folder):
    path, texts, _ = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    everything = _ids(docs)
    assert _ids(pipeline.drop_toxic(spark, docs, path)) == [i for i in everything if i is None or i >= 200 or i % 4]
    assert _ids(pipeline.drop_near_copies(spark, docs, path)) == [i for i in everything if i != 300]
    assert _ids(pipeline.drop_leaks(spark, docs, path)) == [i for i in everything if i != 303]
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, path).dtypes == docs.dtypes
        assert stage(spark, docs.limit(0), path).count() == 0


def test_repeats_are_cut_and_all_else_stays(spark, folder):
    path, texts, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    rows = {r.doc_id: r for r in pipeline.cut_repeats(spark, docs, path).collect()}
    assert rows.keys() == texts.keys()
    assert passage in rows[301].text and passage not in rows[302].text and rows[300].text == ""
    for i, text in texts.items():
        if i not in (300, 302):
            assert (rows[i].text, rows[i].left_text, rows[i].row) == (text, f"own {i}", 7)
        assert rows[i].n_chars == (None if text is None else len(rows[i].text))


def test_cuts_inside_characters_and_shared_ids(spark):
    # The three-byte characters begin alike, so the repeated bytes end inside one.
    same = "x" * 60
    docs = _docs(spark, [(1, same + "中"), (2, "� " + same + "丮 z"), (3, "first " + "q" * 50), (3, "second"), (3, "second")])
    rows = sorted((r.doc_id, r.text) for r in pipeline.cut_repeats(spark, docs, "").collect())
    assert rows == [(1, same + "中"), (2, "�  z"), (3, "first " + "q" * 50), (3, "second"), (3, "second")]


def test_whole_pipeline(spark, folder):
    path, texts, passage = folder
    rows = {r.doc_id: r for r in pipeline.run(spark, path).collect()}
    assert set(rows) == {i for i in texts if i is None or i not in (300, 303) and (i >= 200 or i % 4)}
    assert all((len(r.token_ids) > 0) == bool(r.text) for r in rows.values())
