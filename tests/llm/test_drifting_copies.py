"""Copies of copies drift away from the first text; their links must still be found."""

import random

import pytest

from chunkwise.llm.neardup import near_duplicates
from corpus_pipeline import drop_near_copies


def _drifting_texts():
    """Made-up texts: each one changes a few words of an earlier one of its family."""
    rng = random.Random(4)
    texts = []
    for _ in range(3):
        family = [[f"w{rng.randrange(10**6)}" for _ in range(300)]]
        for _ in range(60):
            words = list(rng.choice(family[-12:]))
            for _ in range(rng.choice([2, 4, 5])):
                words[rng.randrange(300)] = f"x{rng.randrange(10**6)}"
            family.append(words)
        texts += [" ".join(words) for words in family]
    rng.shuffle(texts)
    return texts


def _brute_force_components(texts, percent):
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    smallest = list(range(len(texts)))
    for i, own in enumerate(sets):
        for j in range(i):
            both = len(own & sets[j])
            if 100 * both >= percent * (len(own) + len(sets[j]) - both) and smallest[i] != smallest[j]:
                low, high = sorted((smallest[i], smallest[j]))
                smallest = [low if x == high else x for x in smallest]
    return dict(enumerate(smallest))


@pytest.mark.parametrize("percent", [80, 85])
def test_no_link_between_drifting_copies_is_lost(spark, percent):
    texts = _drifting_texts()
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), similarity=percent / 100)
    assert {r.doc_id: r.component_id for r in found.collect()} == _brute_force_components(texts, percent)


def test_copies_between_080_and_085_are_dropped(spark):
    # made-up texts: four changed words leave 180 of 200 shingles, a similarity of 180 / 220
    words = [f"w{i}" for i in range(204)]
    less = [f"x{i}" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(less))], "doc_id long, text string")
    assert [r.doc_id for r in drop_near_copies(spark, docs, "").collect()] == [1]
