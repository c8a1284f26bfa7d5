"""Group near-duplicate documents with SetSketch registers.

A document is its set of word shingles. Each register keeps, on an exponential
scale, the smallest of one random function over the set. Documents with equal
sets are merged first. Documents that agree on a whole band of registers meet in
a bucket; there, the likelihood of their registers gives an estimate of the
similarity, and every promising pair is confirmed on the full sets.

A bucket never lists all its pairs. Its members are compared with the few that
lie closest to the bucket's centre, which near copies of one text share. Very
large buckets are split, and the centres of the parts meet again. Where a
bucket's members are not all connected after that, those outside its largest
component are compared with every member by their full sets, in blocks, so that
no link between two components is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chunkwise.llm.words import hash_words, mixed, slices
from chunkwise.storage import new_scratch_dir

SHINGLE_WORDS = 5
#: Registers in a band, and how often a pair that is just similar enough for a link may share no band.
BAND_ROWS, MISSED = 5, 1 / 4_000_000
#: Ratio of neighbouring steps on the registers' scale.
BASE = 1.01
#: Standard errors by which an estimate may fall short of a link and still be confirmed, and exceed it to leave no doubt.
SHORT_ERRORS, SURE_ERRORS = 4.5, 3.5
#: Members next to a bucket's centre that the others are compared with, and a bucket's most members.
CENTRES, BUCKET_ROWS = 5, 4096
#: Shingles in a block of members that are compared by their full sets; a longer text makes the block longer.
BLOCK_SHINGLES = 2_000_000

_PLACE = mixed(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


@dataclass(frozen=True)
class LinkRule:
    """The similarity of a link, and what finding all links of that similarity takes."""

    similarity: Fraction
    bands: int
    worth_confirming: float
    sure: float

    @classmethod
    def of(cls, similarity: float) -> LinkRule:
        """Less similar links need more bands: 26 at 0.85, 39 at 0.8, and 479 at 0.5, the least that is accepted."""
        if not 0.5 <= similarity <= 1:
            raise ValueError(f"similarity must be from 0.5 to 1, not {similarity}")
        agree = min(similarity, 0.85) ** BAND_ROWS  # more similar links keep the 26 bands, for exact estimates
        bands = math.ceil(math.log(MISSED) / math.log1p(-agree))
        n, variance = bands * BAND_ROWS, similarity * (1 - similarity)
        spread = SURE_ERRORS ** 2 / n
        sure = (similarity + spread / 2 + math.sqrt(spread * (variance + spread / 4))) / (1 + spread)
        return cls(Fraction(similarity).limit_denominator(10_000), bands, similarity - SHORT_ERRORS * math.sqrt(variance / n), sure)

    def links(self, shared, either):
        """Whether sets with so many shared shingles, of so many that either has, are linked; for arrays and columns."""
        return shared * self.similarity.denominator >= either * self.similarity.numerator


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one, of all its words; a text
    without words has none.
    """
    for _, data, offsets in slices(texts):
        words, first = hash_words(data, offsets)
        count = np.diff(first)
        end = np.repeat(first[1:], count)
        at = np.arange(len(words))
        padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
        total = np.zeros(len(words), np.uint64)
        for k in range(SHINGLE_WORDS):
            total += np.where(at + k < end, padded[k:k + len(words)] * _PLACE[k], np.uint64(0))
        total = mixed(total)
        for a, b in zip(first, first[1:]):
            yield np.unique(total[a:max(b - SHINGLE_WORDS + 1, min(a + 1, b))])


def registers(sets: list[np.ndarray], count: int) -> np.ndarray:
    """A row of ``count`` registers for each set, none of which may be empty."""
    factors = mixed(np.arange(101, 101 + count, dtype=np.uint64)) | np.uint64(1)
    shifts = mixed(np.arange(7001, 7001 + count, dtype=np.uint64))
    values = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    least = np.stack([np.minimum.reduceat(values * f + s, starts) for f, s in zip(factors, shifts)], axis=1)
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0 ** 64)
    return np.clip(np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(BASE)) + 2000, 0, 32767).astype(np.int16)


def estimated_similarity(a: np.ndarray, size_a: int, b: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of one set to each of several, from registers and sizes."""
    higher, lower = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (size_a / (size_a + sizes_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 51)[None, :]
    similarity = grid * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - v * similarity), chance(v - u * similarity)
    tiny = 1e-12
    fit = (higher * np.log(up + tiny) + lower * np.log(down + tiny)
           + (len(a) - higher - lower) * np.log(np.maximum(1 - up - down, 0) + tiny))
    return similarity[np.arange(len(b)), fit.argmax(axis=1)]


def bucket_links(docs: np.ndarray, sizes: np.ndarray, marks: np.ndarray, rule: LinkRule) -> tuple[int, list[tuple[int, int]]]:
    """The member at a bucket's centre, and the pairs worth confirming."""
    typical = np.sort(marks, axis=0)[len(marks) // 2]
    order = np.lexsort((docs, -(marks == typical).sum(axis=1)))
    docs, sizes, marks = docs[order], sizes[order], marks[order]
    pairs, sure = [], None
    for c in range(min(CENTRES, len(docs) - 1)):
        similar = estimated_similarity(marks[c], sizes[c], marks[c + 1:], sizes[c + 1:])
        worth = similar >= rule.worth_confirming
        if sure is None:
            sure = np.concatenate([[True], similar >= rule.sure])
        elif sure[c]:  # both hang on the first centre already
            worth &= ~sure[c + 1:]
        pairs += [(min(docs[c], x), max(docs[c], x)) for x in docs[c + 1:][worth]]
    return docs[0], pairs


def _compare_buckets(batches: Iterator[pa.RecordBatch], rule: LinkRule) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of sorted buckets; for a part of a split bucket also (its key, its centre)."""
    kept: pa.Table | None = None

    def compared(rows: pa.Table) -> pa.RecordBatch:
        key, part, parts, docs, sizes = (np.asarray(rows[c]) for c in ("key", "part", "parts", "doc", "size"))
        marks = np.asarray(rows["registers"].combine_chunks().flatten()).reshape(-1, rule.bands * BAND_ROWS)
        edges = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (part[1:] != part[:-1]), [True]]))
        found, keys = set(), []
        for a, b in zip(edges, edges[1:]):
            centre, pairs = bucket_links(docs[a:b], sizes[a:b], marks[a:b], rule)
            found.update(pairs)
            if parts[a] > 1:
                keys.append((key[a], centre))
        links = list(found)
        return pa.RecordBatch.from_arrays([
            pa.array([None] * len(links) + [k for k, _ in keys], pa.int64()),
            pa.array([a for a, _ in links] + [c for _, c in keys], pa.int64()),
            pa.array([b for _, b in links] + [None] * len(keys), pa.int64())], names=["key", "a", "b"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept else rows
        key, part = np.asarray(rows["key"]), np.asarray(rows["part"])
        last = len(key) - int(np.argmax((key != key[-1])[::-1] | (part != part[-1])[::-1])) if len(key) and not (
            (key == key[-1]).all() and (part == part[-1]).all()) else 0
        if last:
            yield compared(rows.slice(0, last))
        kept = rows.slice(last)
    if kept:
        yield compared(kept)


def band_keys(rule: LinkRule) -> Column:
    """The bucket of each band of ``registers``."""
    return F.transform(F.sequence(F.lit(0), F.lit(rule.bands - 1)),
                       lambda b: F.xxhash64(b, F.slice("registers", b * BAND_ROWS + 1, F.lit(BAND_ROWS))))


def candidate_pairs(sketches: DataFrame, rule: LinkRule) -> DataFrame:
    """Distinct pairs (a, b), a < b, that may be links, from rows (doc, size, registers)."""
    spark = sketches.sparkSession

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare_buckets(batches, rule)

    members = sketches.select("doc", F.explode(band_keys(rule)).alias("key"))
    found = None
    while True:
        crowded = members.withColumn("n", F.count(F.lit(1)).over(W.partitionBy("key"))).where("n > 1")
        parts = F.ceil(F.col("n") / BUCKET_ROWS).cast("int")
        placed = crowded.select("doc", "key", parts.alias("parts"), F.pmod(F.xxhash64("doc", "key"), parts).cast("int").alias("part"))
        folder = new_scratch_dir(spark, "pairs")
        (placed.join(sketches, "doc").repartition("key", "part").sortWithinPartitions("key", "part")
         .select("key", "part", "parts", "doc", "size", "registers")
         .mapInArrow(compare, "key long, a long, b long").write.parquet(folder))
        rows = spark.read.parquet(folder)
        pairs = rows.where("key is null").select("a", "b")
        found = pairs if found is None else found.unionAll(pairs)
        members = rows.where("key is not null").select(F.col("a").alias("doc"), "key").distinct()
        if members.isEmpty():
            return found.distinct()


def _link_components(rows: pa.Table, rule: LinkRule) -> pa.Table:
    """Links of one block by full sets: one from each outsider to every other component that it has links with."""
    docs, component, outside = (np.asarray(rows[c]) for c in ("doc", "component", "outside"))
    sets = rows["shingles"].combine_chunks()
    size = np.asarray(sets.value_lengths()).astype(np.int64)
    values, codes = np.unique(np.asarray(sets.flatten()), return_inverse=True)
    own = np.split(codes, np.cumsum(size)[:-1])
    members = np.flatnonzero(~outside)
    links = []
    if len(members):
        theirs = np.concatenate([own[m] for m in members])
        starts = np.cumsum(size[members]) - size[members]
        wanted = np.zeros(len(values), bool)
        for i in np.flatnonzero(outside):
            wanted[own[i]] = True
            shared = np.add.reduceat(wanted[theirs], starts, dtype=np.int64)
            wanted[own[i]] = False
            linked = members[rule.links(shared, size[members] + size[i] - shared) & (component[members] != component[i])]
            links += [(docs[i], docs[m]) for m in linked[np.unique(component[linked], return_index=True)[1]]]
    return pa.table([pa.array([a for a, _ in links], pa.int64()), pa.array([b for _, b in links], pa.int64())], names=["a", "b"])


def links_between_components(sketches: DataFrame, roots: DataFrame, sets_of: Callable[[DataFrame], DataFrame], rule: LinkRule) -> DataFrame:
    """Links (a, b) within buckets that join what ``roots`` (id, root) does not connect yet.

    Buckets whose members were all centres have no such links. In the others,
    everyone outside the largest component meets all members, in blocks of
    bounded size, with their full sets, which ``sets_of`` gives for a table of
    ids. Only links leave a block, however many pairs are nearly alike.
    """
    placed = sketches.join(roots, sketches["doc"] == roots["id"], "left").select(
        "doc", "size", F.coalesce("root", "doc").alias("component"), F.explode(band_keys(rule)).alias("key"))
    parts = placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("shingles"))
    mixed_buckets = parts.groupBy("key").agg(
        F.sum("rows").alias("n"), F.sum("shingles").alias("all"), F.max(F.struct("rows", "component", "shingles")).alias("main")).where(
        (F.col("n") > CENTRES + 1) & (F.col("n") > F.col("main.rows")))
    blocks = F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int")
    outer_blocks = F.ceil((F.col("all") - F.col("main.shingles")) / BLOCK_SHINGLES).cast("int")

    def seats(outside: bool) -> Column:
        """A member sits in its block once for each block of outsiders, and the other way round."""
        own, others = (outer_blocks, blocks) if outside else (blocks, outer_blocks)
        mine = F.pmod(F.xxhash64("doc", "key"), own).cast("int")
        return F.transform(F.sequence(F.lit(0), others - 1), lambda other: F.struct(
            F.lit(outside).alias("outside"), (mine if outside else other).alias("outer_block"), (other if outside else mine).alias("block")))

    def link(rows: pa.Table) -> pa.Table:
        return _link_components(rows, rule)

    folder = new_scratch_dir(sketches.sparkSession, "seats")
    (placed.join(mixed_buckets, "key").select("doc", "component", "key", F.inline(
        F.when(F.col("component") != F.col("main.component"), F.concat(seats(True), seats(False))).otherwise(seats(False))))
     .write.parquet(folder))
    seated = sketches.sparkSession.read.parquet(folder)
    return (seated.join(sets_of(seated.select("doc").distinct()), "doc")
            .select("key", "outer_block", "block", "outside", "component", "doc", "shingles")
            .groupBy("key", "outer_block", "block").applyInArrow(link, "a long, b long").distinct())


def connected(links: DataFrame) -> DataFrame:
    """(id, root) for every id of the links (a, b): the smallest id that it is connected with.

    Each round joins every id's larger neighbours, then its smaller ones, to
    the smallest neighbour. Rounds are written to the shared folder.
    """
    spark = links.sparkSession

    def saved(rows: DataFrame) -> tuple[DataFrame, tuple]:
        folder = new_scratch_dir(spark, "links")
        rows.write.parquet(folder)
        rows = spark.read.parquet(folder)
        return rows, tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first())

    def to_smallest(rows: DataFrame) -> DataFrame:
        """Edges from each neighbour of ``a`` to the smallest of a and its neighbours b."""
        return rows.join(rows.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "a")

    edges, state = saved(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_smallest(both).where("b > a").select(F.col("least").alias("a"), "b").distinct()
        down = to_smallest(large.select(F.col("b").alias("a"), F.col("a").alias("b")))
        small = down.select("least", F.explode(F.array("a", "b")).alias("b")).where("least < b").select(F.col("least").alias("a"), "b")
        edges, after = saved(small.distinct())
        if after == state:
            return edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("root")).unionAll(edges.select(F.col("a"), F.col("a")).distinct())
        state = after


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``id_col``, n_shingles and component_id of every document.

    Documents are linked if their sets of 5-word shingles have a similarity of
    ``similarity`` or more; component_id is the smallest id that links lead to. Documents
    without words are linked with nothing. Ids are whole numbers; rows without
    one are left out, and rows that share one are looked at singly but end up in
    the same component.
    """
    spark, rule = docs.sparkSession, LinkRule.of(similarity)
    source = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("body")).where("doc is not null")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, _, offsets in slices(batch["body"]):
                rows = len(offsets) - 1
                sets = list(shingle_sets(batch["body"].slice(row, rows)))
                full = [k for k, s in enumerate(sets) if len(s)]
                marks: list = [None] * rows
                if full:
                    for k, m in zip(full, registers([sets[k] for k in full], rule.bands * BAND_ROWS)):
                        marks[k] = m
                digest = [int(np.bitwise_xor.reduce(mixed(s ^ np.uint64(0x5DEECE66D))).astype(np.int64)) if len(s) else None for s in sets]
                check = [int(s.sum().astype(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch["doc"].slice(row, rows), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest, pa.int64()),
                    pa.array(check, pa.int64()), pa.array(marks, pa.list_(pa.int16()))], names=["doc", "size", "digest", "check", "registers"])
                row += rows

    folder = new_scratch_dir(spark, "sketches")
    source.mapInArrow(sketch, "doc long, size long, digest long, check long, registers array<smallint>").write.parquet(folder)
    sketches = spark.read.parquet(folder)
    folder = new_scratch_dir(spark, "sets")
    (sketches.where("size > 0").groupBy("digest", "check", "size").agg(F.min(F.struct("doc", "registers")).alias("first"))
     .select("digest", "check", "size", "first.*").write.parquet(folder))
    distinct_sets = spark.read.parquet(folder)

    def set_of(texts: pa.Array) -> pa.Array:
        return pa.array((s.view(np.int64) for s in shingle_sets(texts)), pa.list_(pa.int64()), size=len(texts))

    def sets_of(wanted: DataFrame) -> DataFrame:
        """(doc, shingles) of the wanted documents."""
        return source.join(wanted, "doc", "left_semi").select("doc", F.arrow_udf(set_of, "array<bigint>")("body").alias("shingles"))

    def confirmed(candidates: DataFrame) -> DataFrame:
        """The pairs that are links by their full sets."""
        folder = new_scratch_dir(spark, "candidates")
        candidates.write.parquet(folder)
        pairs = spark.read.parquet(folder)
        sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct().hint("merge"))
        both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("left")), "a")
                .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("right")), "b"))
        shared = F.size(F.array_intersect("left", "right"))
        return both.select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right") - shared).alias("either")).where(
            rule.links(F.col("shared").cast("long"), F.col("either").cast("long"))).select("a", "b")

    marked = distinct_sets.select("doc", "size", "registers")
    roots = connected(confirmed(candidate_pairs(marked, rule)))
    # a root and its members are links enough: they hold all that is connected so far
    known = roots.select(F.col("root").alias("a"), F.col("id").alias("b")).where("a < b")
    roots = connected(known.unionAll(links_between_components(marked, roots, sets_of, rule)))

    same = distinct_sets.join(roots, distinct_sets["doc"] == roots["id"], "left").select(
        "digest", "check", "size", F.coalesce("root", "doc").alias("component"))
    return sketches.join(same, ["digest", "check", "size"], "left").select(
        F.col("doc").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))
