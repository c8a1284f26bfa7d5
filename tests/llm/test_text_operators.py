"""Operators on single texts and pages, against brute force and exact round trips. All rows are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chunkwise.llm import bpe, chat, decontaminate, fingerprints, sharding, toxicity, webtext
from chunkwise.llm.jobs import tokenizer_path

ODD = [None, "", " ", "a", "é" * 40, "x" * 70_000, "Hello  wörld!\n\t it's 12 <|endoftext|> 中文🙂", "a\x00b 　 \x1c c"]


@pytest.fixture(scope="module")
def automaton():
    with open(tokenizer_path(), encoding="utf-8") as f:
        return bpe.TokenizationAutomaton(f.read())


def test_tokens_equal_the_tokenizers_library(automaton):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path())
    draw = random.Random(3)
    texts = [t or "" for t in ODD] + ["".join(draw.choice("aab eht'sdrn  \n12.é中-=”\u2003") for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    wanted = [library.encode(text, add_special_tokens=False).ids for text in texts]
    row = 0
    for ids, offsets in automaton.encode_texts(pa.array(texts)):
        assert automaton.decode_texts(ids, offsets).to_pylist() == texts[row:row + len(offsets) - 1]
        for a, b in zip(offsets, offsets[1:]):
            assert ids[a:b].tolist() == wanted[row]
            row += 1
    assert row == len(texts)


def test_token_columns_round_trip(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    coded = docs.withColumn("ids", bpe.token_ids(spark, F.col("text"), tokenizer_path()))
    rows = coded.withColumn("back", bpe.decoded_text(spark, F.col("ids"), tokenizer_path())).collect()
    assert [r.back for r in rows] == [t or "" for t in ODD]
    assert rows[0].ids == []


def test_special_tokens_between_other_text(automaton):
    text = "a<|endoftext|><|endoftext|> b's"
    (ids, offsets), = automaton.encode_texts(pa.array([text, "<|endof", "text|>"]))
    assert [automaton.labels[i] for i in ids[:offsets[1]]] == [b"a", b"<|endoftext|>", b"<|endoftext|>", b" b", b"'s"]
    assert automaton.special["<|endoftext|>"] not in ids[offsets[1]:]


def _edits(item: str, text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_full_table():
    draw = random.Random(5)
    for _ in range(400):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 12)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 25)))
        assert decontaminate.nearest_distance(decontaminate.letter_masks(item), len(item), text) == _edits(item, text)


def test_leaks_with_edits_are_found(spark):
    item = "the quick brown fox jumps over the lazy dog while the slow green turtle sleeps under the tall old tree"
    edited = item.replace("brown", "brawn").replace("slow", "sloow").upper()
    docs = spark.createDataFrame([(1, f"before {item} after", 7), (2, edited, 7), (3, item[:60], 7), (4, None, 7), (5, "", 7), (1, f"before {item} after", 7)],
                                 "doc_id long, text string, distance int")
    items = spark.createDataFrame([(10, item), (11, None), (12, ""), (13, "an item that no document holds at all, not even in part")], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.find_leaks(docs, items).collect())
    assert found == [(1, 10, 0), (1, 10, 0), (2, 10, 2)]
    assert decontaminate.find_leaks(docs.limit(0), items).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i if i % 50 else None, "same text " * 20 if i % 3 == 0 else f"text {i} " * (i % 40), "x") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    shards = sharding.shard_by_size(docs, 5).groupBy("shard").agg(
        F.sum("size").alias("size"), F.count("slot").alias("n"), F.countDistinct("slot").alias("d"), F.max("slot").alias("last")).collect()
    sizes = [r["size"] for r in shards]
    assert len(shards) == 5 and sum(r["n"] for r in shards) == len(rows)
    assert max(sizes) < 1.05 * min(sizes)
    assert all(r["n"] == r["d"] == r["last"] + 1 for r in shards)
    assert sharding.shard_by_size(docs.limit(0), 5).count() == 0


def test_fingerprints_follow_the_terms(spark):
    draw = random.Random(1)
    words = [f"word{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    texts += [texts[0], " ".join(reversed(texts[1].split())), " ".join(texts[2].split()[:45]), None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lexicon = fingerprints.band_lexicon(docs, band=(0.5, 7.0))
    marked = docs.withColumn("lexicon", lexicon).select("doc_id", fingerprints.fingerprint(F.col("text"), F.col("lexicon")).alias("f"))
    marks = {r.doc_id: r.f for r in marked.collect()}
    assert marks[300] == marks[0] and marks[301] == marks[1] and marks[303] == marks[304] == []
    pairs = spark.createDataFrame([(marks[2], marks[302]), (marks[2], marks[3]), (marks[0], marks[300])], "a array<long>, b array<long>")
    part, other, same = (r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and part > 0.3 > other


def test_fingerprints_tell_large_groups_of_copies_apart(spark):
    # made-up texts: two of them are copied so often that no term of theirs is in the lexicon
    a, b, *others = [" ".join(f"{name}{i}" for i in range(100)) for name in ("a", "b", *(f"c{k}x" for k in range(100)))]
    light, half = " ".join(a.split()[:95]), " ".join(a.split()[:50] + others[0].split()[:50])
    docs = spark.createDataFrame([(t,) for t in [a] * 100 + [b] * 100 + others], "text string")
    rows = spark.createDataFrame([(a, a), (a, b), (a, light), (a, half), (a, ""), (a, others[0])], "one string, other string")
    lexicon = fingerprints.band_lexicon(docs)
    marked = rows.withColumn("lexicon", lexicon).select(*[fingerprints.fingerprint(F.col(c), F.col("lexicon")).alias(c) for c in rows.columns])
    same, foreign, lightly, halved, empty, rare = (r[0] for r in marked.select(fingerprints.likeness(F.col("one"), F.col("other"))).collect())
    assert same == 1 > lightly > halved > 0.1 and foreign == empty == rare == 0


def test_toxicity_on_held_out_texts(spark):
    # made-up insult: only together with a group's name does it make a text toxic
    draw = random.Random(2)

    def row(i: int) -> tuple:
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = [f"w{draw.randint(0, 400)}" for _ in range(30)] + ["blorf"] * insult + ["zarkians"] * group
        draw.shuffle(words)
        return i, " ".join(words), int(insult and group)

    docs = spark.createDataFrame([row(i) for i in range(3000)] + [(9001, None, 0), (9002, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 2000").select("doc_id", "toxic"))
    scored = docs.select("doc_id", "toxic", toxicity.toxicity(spark, F.col("text"), model).alias("s")).where("doc_id >= 2000").collect()
    assert all(0 <= r.s <= 1 for r in scored)
    right = [(r.s >= 0.5) == (r.toxic == 1) for r in scored if r.doc_id < 9000]
    assert np.mean(right) > 0.97


def test_role_repair_is_the_cheapest():
    def all_costs(roles, state, cost):
        if not roles:
            yield cost + chat.INSERT * len(chat.closing_turns(state))
            return
        for c, new, _, _ in chat._choices(roles[0])[state]:
            yield from all_costs(roles[1:], new, cost + c)

    for roles in itertools.product([*chat.ROLES, None], repeat=4):
        costs, _ = chat.cheapest_paths(list(roles), chat.START)
        assert min(c + chat.INSERT * len(chat.closing_turns(s)) for s, c in enumerate(costs)) == min(all_costs(roles, chat.START, 0))


def test_chats_are_legal_across_blocks(spark):
    # made-up turns: one conversation longer than a block, one in disorder, one without turn numbers
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"t{t}") for t in range(1300)]
    rows += [(2, 0, "assistant", "hi"), (2, 1, "system", None), (2, 2, "user", "a"), (2, 3, "user", "b"), (None, None, None, ""), (3, None, "bot", "x")]
    out = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id", "position").collect()
    for conv in (None, 1, 2, 3):
        text = "".join(r.piece for r in out if r.conv_id == conv)
        roles = [p.split("|>")[0] for p in text.split("<|")[1:] if not p.startswith("end")]
        assert roles[-1] == "assistant" and text.endswith(chat.CLOSING) and text.count(chat.CLOSING) == len(roles)
        turns = roles[1:] if roles[0] == "system" else roles
        assert turns == ["user", "assistant"] * (len(turns) // 2)
    assert sum(r.action == "keep" for r in out if r.conv_id == 1) == 1300


def test_main_text_of_pages(spark):
    page = ('<html><head><title>T</title></head><body><nav><a href="/x">Menu</a></nav><div class="cookie-notice">Accept</div>{}'
            '<section id="comments"><p>First!</p></section><footer>&copy; me</footer></body></html>')
    rows = [(1, "https://a.example/1", page.format("<article><h1>One &amp; only</h1><p>Some <b>bold</b>\n text<p>More<br>text</article>")),
            (2, "https://b.example/1", page.format("<p>Share this site</p><p>A long first story about rivers and hills.</p>")),
            (3, "https://b.example/2", page.format("<p>Share this site</p><p>Another long story about towns and roads.</p>")),
            (4, None, None), (5, "", "no markup"), (6, "https://c.example", "")]
    texts = {r.page_id: r.text for r in webtext.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts == {1: "One & only\nSome bold text\nMore text", 2: "A long first story about rivers and hills.",
                     3: "Another long story about towns and roads.", 4: "", 5: "no markup", 6: ""}


def test_titles_in_an_article_are_not_taken_for_its_surroundings():
    page = ('<article><h2 id="related-work">Related work</h2><section id="search-methods"><p class="notice-period">We search.</p></section>'
            '<div class="share-buttons">Share</div><div class="ad">Buy</div><div id="related-posts">More</div></article><p id="search-tips">Tips</p>')
    assert [line.text for line in webtext.text_lines(page)] == ["Related work", "We search."]


@pytest.mark.parametrize("html", ["<a", "<a ", '<a "', "<script", "</script ", "<!--", "<!", "<b>", "<p>", "<p><b></i>", "<div class=", "&amp"])
def test_broken_pages_take_no_longer_than_whole_ones(html):
    start = time.perf_counter()
    webtext.text_lines(html * (400_000 // len(html)))
    assert time.perf_counter() - start < 10


def test_unclosed_markup_ends_with_the_page():
    assert [x.text for x in webtext.text_lines("<p>One</p><p>Two <a href='x")] == ["One", "Two"]
    assert [x.text for x in webtext.text_lines("<p>1 < 2</p><!-- rest <p>gone</p>")] == ["1 < 2"]


def test_shared_lines_are_a_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b, 1):
                new.append(row[j - 1] + 1 if x == y else max(row[j], new[-1]))
            row = new
        return row[-1]

    draw = random.Random(4)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        found = [a[i] for i in sorted(webtext.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest(a, b) and all(x in rest for x in found)


def test_term_sets_are_the_same_in_any_slice():
    texts = pa.array(["a b", None, "", "Idiot, a"])
    terms, starts = toxicity.term_sets(texts)
    assert list(np.diff(starts))[1:3] == [0, 0]
    again, _ = toxicity.term_sets(texts.slice(3))
    assert list(again) == list(terms[starts[3]:])
    assert os.path.exists(tokenizer_path())
