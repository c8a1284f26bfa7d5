"""Find benchmark items that leaked into documents, allowing for edits.

If a document holds an item with at most k edits, then cutting the item into
k + 1 pieces leaves at least one piece untouched. All pieces are searched at
once with an Aho-Corasick automaton, and each hit is confirmed with Myers'
bit-parallel edit distance on the stretch of text around it.
"""

from __future__ import annotations

import functools

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Bytes of item text that are sent to the workers and searched at once.
BLOCK_BYTES = 2_000_000


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def letter_masks(item: str) -> dict[str, int]:
    """For each letter, the positions in ``item`` that hold it, as bits."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def nearest_distance(masks: dict[str, int], length: int, text: str) -> int:
    """The fewest edits that turn the item into some part of ``text``."""
    full, top = (1 << length) - 1, 1 << length - 1
    up, down, score, best = full, 0, length, length
    for c in text:
        equal = masks.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | ~(horizontal | up), up & horizontal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
            best = min(best, score)
        rise, fall = rise << 1, fall << 1
        up = (fall | ~(vertical | rise)) & full
        down = rise & vertical & full
    return best


class ItemSearch:
    """Searches texts for any of the given items."""

    def __init__(self, items: tuple[str, ...], error_rate: float):
        self.items = items
        self.budgets = [int(len(x) * error_rate) for x in items]
        self.masks = [letter_masks(x) for x in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for i, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces.setdefault(item[a:b], []).append((i, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.empty = not pieces
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The items found in a normalized text, by their number, with the fewest edits needed."""
        found: dict[int, int] = {}
        if self.empty:
            return found
        seen = set()
        for last, places in self.automaton.iter(text):
            for i, piece_end in places:
                start = last + 1 - piece_end
                if found.get(i) == 0 or (i, start) in seen:
                    continue
                seen.add((i, start))
                item, budget = self.items[i], self.budgets[i]
                if start >= 0 and text.startswith(item, start):
                    found[i] = 0
                elif budget:
                    near = text[max(0, start - budget):start + len(item) + budget]
                    distance = nearest_distance(self.masks[i], len(item), near)
                    if distance <= min(budget, found.get(i, budget)):
                        found[i] = distance
        return found


@functools.lru_cache(maxsize=2)
def _search(items: tuple[str, ...], error_rate: float) -> ItemSearch:
    """One search for each Python worker and block of items."""
    return ItemSearch(items, error_rate)


def _leaks_of_block(spark: SparkSession, docs: DataFrame, items: DataFrame, text: str, error_rate: float) -> DataFrame:
    rows = items.collect()
    block = spark.sparkContext.broadcast(([r.item_id for r in rows], tuple(normalized(r.item_text) for r in rows)))
    found_type = F.array(F.struct(F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("distance")))
    kind = spark.range(1).select(found_type.alias("found")).schema["found"].dataType

    @F.arrow_udf(kind)
    def leaks(texts: pa.Array) -> pa.Array:
        ids, item_texts = block.value
        search = _search(item_texts, error_rate)
        found = ([{"item_id": ids[i], "distance": d} for i, d in sorted(search.find(normalized(t.as_py())).items())] for t in texts)
        return pa.array(found, type=to_arrow_type(kind), size=len(texts))

    return docs.withColumn("leak", F.explode(leaks(F.col(text))))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", error_rate: float = ERROR_RATE) -> DataFrame:
    """One row (``id_col``, item_id, distance) for each item that a document holds.

    An item counts as held if some part of the document's text becomes the
    item with at most ``error_rate`` edits a character, after lower-casing and
    with white space as single spaces. Null and empty texts hold nothing, and
    null or empty items are held by nothing; repeated rows give repeated
    results. Items are searched in blocks of bounded size, so their number is
    free; each block reads the documents once.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text")).where("item_text is not null")
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    found = None
    for b in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == b) if blocks > 1 else items
        part = _leaks_of_block(spark, docs, own, "body", error_rate)
        found = part if found is None else found.unionAll(part)
    return found.select(F.col("doc").alias(id_col), F.col("leak.item_id").alias("item_id"), F.col("leak.distance").alias("distance"))
