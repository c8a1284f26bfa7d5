"""Interpolated modified Kneser-Ney language model with sorted hash arrays.

Spark counts words and word pairs; every task merges its own counts first, so
that only distinct ones are shuffled. The counts end up as arrays in files on
the shared folder: the sorted hashes of all words, and for each word the sorted
numbers of its followers. Workers map these files into memory to score texts,
so the model may be larger than a worker's memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.words import hash_words, slices
from chunkwise.storage import new_scratch_dir

#: The token after each text's last word, and the context of its first.
END = np.uint64(0x0123456789ABCDEF)
#: Bytes of training text for each file of the model.
FILE_BYTES = 12_000_000
#: Distinct counts that a task holds before it passes them on.
HELD_COUNTS = 2_500_000
#: Counts of pairs fit a byte; larger ones are listed apart.
LARGE = 255


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token hashes of several texts, each followed by an end, and where each text begins."""
    words, first = hash_words(data, offsets)
    starts = first + np.arange(len(offsets))
    tokens = np.full(starts[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[starts[1:] - 1] = False
    tokens[inside] = words
    return tokens, starts


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with the sum of their counts."""
    every, number = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[:len(every)])
    return every[first], np.add.reduceat(number[order], first) if len(first) else number[:0]


def _counted(parts: Iterator[np.ndarray], bucket_of) -> Iterator[pa.RecordBatch]:
    """Counts of the keys in ``parts`` as rows (bucket, keys, counts)."""
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def passed_on() -> pa.RecordBatch:
        key, count = merged(keys, counts)
        bucket = bucket_of(key)
        edges = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
        rows = [(int(bucket[a]), key[a:b].tobytes(), count[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges, edges[1:])]
        columns = list(zip(*rows))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                                          names=["bucket", "keys", "counts"])

    for part in parts:
        if len(part):
            key, count = np.unique(part, return_counts=True)
            keys.append(key)
            counts.append(count)
        if sum(map(len, keys)) > HELD_COUNTS:
            yield passed_on()
            keys, counts = [], []
    if keys:
        yield passed_on()


def _save(folder: str, name: str, array: np.ndarray) -> str:
    """Write an array under a name of its own, so that a repeated task does no harm."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex}.npy"
    with system.open_output_stream(f"{path}/{name}") as out:
        np.save(out, array)
    return f"{folder}/{name}"


@lru_cache(maxsize=None)
def _mapped(path: str) -> np.ndarray:
    """An array of the model, mapped into memory."""
    if "://" in path and not path.startswith("file:"):
        return np.load(SparkFiles.get(path.rsplit("/", 1)[-1]), mmap_mode="r")
    return np.load(path.removeprefix("file://").removeprefix("file:"), mmap_mode="r")


def discounts(count_of_counts: list[int]) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = count_of_counts
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0.01] * 3, [0.99, 1.99, 2.99])])


@dataclass
class Vocabulary:
    """The training words: files with their sorted hashes and counts, by the hashes' first bits."""

    bits: int
    hashes: list[str | None]
    counts: list[str | None]
    starts: np.ndarray
    tokens: int

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and count of each of some sorted hashes; a word not known has the number ``size``."""
        number, count = np.full(len(words), self.size), np.zeros(len(words), np.int64)
        edges = np.searchsorted(words >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(edges)):
            if self.hashes[k]:
                a, b = edges[k], edges[k + 1]
                known = _mapped(self.hashes[k])
                at = np.minimum(np.searchsorted(known, words[a:b]), len(known) - 1)
                there = known[at] == words[a:b]
                number[a:b] = np.where(there, self.starts[k] + at, self.size)
                count[a:b] = np.where(there, _mapped(self.counts[k])[at], 0)
        return number, count


def _learn_words(texts: DataFrame, folder: str, bits: int) -> Vocabulary:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (tokens_of(data, offsets)[0] for b in batches for _, data, offsets in slices(b["body"]))
        return _counted(parts, lambda key: (key >> np.uint64(64 - bits)).astype(np.int64))

    def store(rows: pa.Table) -> pa.Table:
        key, number = merged([np.frombuffer(b, np.uint64) for b in rows["keys"].to_pylist()],
                             [np.frombuffer(b, np.uint32).astype(np.int64) for b in rows["counts"].to_pylist()])
        return pa.table({"bucket": rows["bucket"][:1], "hashes": [_save(folder, "words", key)], "numbers": [_save(folder, "counts", number)],
                         "size": pa.array([len(key)], pa.int64()), "tokens": pa.array([int(number.sum())], pa.int64())})

    rows = (texts.mapInArrow(count, "bucket int, keys binary, counts binary").groupBy("bucket")
            .applyInArrow(store, "bucket int, hashes string, numbers string, size long, tokens long").collect())
    by = {r.bucket: r for r in rows}
    every = [by.get(k) for k in range(1 << bits)]
    return Vocabulary(bits, [r and r.hashes for r in every], [r and r.numbers for r in every],
                      np.concatenate([[0], np.cumsum([r.size if r else 0 for r in every])]).astype(np.int64), sum(r.tokens for r in rows))


@dataclass
class PairModel:
    """Chances of a word after another, backed off to the number of different words it follows."""

    words: Vocabulary
    parts: int
    pairs: dict[int, dict[str, str]] = field(default_factory=dict)
    follows: dict[int, str] = field(default_factory=dict)
    pair_discounts: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    word_discounts: np.ndarray = field(default_factory=lambda: discounts([0] * 4))
    distinct_pairs: int = 0
    spare: float = 1.0

    def part_of(self, number: np.ndarray) -> np.ndarray:
        """The file that holds the figures of a word number."""
        return number * self.parts // max(self.words.size, 1)

    def first_of(self, part: int) -> int:
        return -(-part * self.words.size // self.parts)

    def backed_off(self, number: np.ndarray) -> np.ndarray:
        """The chance of each of some sorted words by themselves; the unknown count as one more word."""
        different = np.zeros(len(number), np.int64)
        edges = np.searchsorted(self.part_of(number), np.arange(self.parts + 1))
        for k in np.flatnonzero(np.diff(edges)):
            if k in self.follows:
                different[edges[k]:edges[k + 1]] = _mapped(self.follows[k])[number[edges[k]:edges[k + 1]] - self.first_of(k)]
        taken = self.word_discounts[np.minimum(different, 3)]
        return (different - taken) / max(self.distinct_pairs, 1) + self.spare / (self.words.size + 1)

    def after(self, context: np.ndarray, word: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """The chance of each word after its context, for pairs sorted by both; ``alone`` has the words' own chances."""
        chance = alone.copy()
        edges = np.searchsorted(self.part_of(context), np.arange(self.parts + 1))
        for k in np.flatnonzero(np.diff(edges)):
            if k not in self.pairs:
                continue
            a, b = edges[k], edges[k + 1]
            files = {name: _mapped(path) for name, path in self.pairs[k].items()}
            own = context[a:b] - self.first_of(k)
            low, end = files["starts"][own].astype(np.int64), files["starts"][own + 1].astype(np.int64)
            high = end.copy()
            followers = files["followers"]
            while (open_ := low < high).any():
                middle = (low + high) // 2
                less = open_ & (followers[np.minimum(middle, len(followers) - 1)] < word[a:b])
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            at = np.minimum(low, len(followers) - 1)
            count = np.where((low < end) & (followers[at] == word[a:b]), files["counts"][at], 0).astype(np.int64)
            large = np.flatnonzero(count == LARGE)
            count[large] = files["large"][np.searchsorted(files["large_at"], at[large])]
            total, kinds = files["totals"][own], files["kinds"][own]
            seen = np.maximum(count - self.pair_discounts[np.minimum(count, 3)], 0) / np.maximum(total, 1)
            left = kinds @ self.pair_discounts[1:] / np.maximum(total, 1)
            chance[a:b] = np.where(total > 0, seen + left * alone[a:b], alone[a:b])
        return chance

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, known tokens, and log10 chances by word counts and by the model, of several texts."""
        tokens, starts = tokens_of(data, offsets)
        distinct, which = np.unique(tokens, return_inverse=True)
        number, count = self.words.find(distinct)
        order = np.argsort(number, kind="stable")
        alone = np.empty(len(distinct))
        alone[order] = self.backed_off(number[order])
        base = np.log10((count + 1) / (self.words.tokens + self.words.size + 1))
        end = np.searchsorted(distinct, END)
        context = np.concatenate([[end], which[:-1]])  # a text's first word comes after the end of another
        pair, back = np.unique(number[context] << 32 | number[which], return_inverse=True)
        own = np.empty(len(pair))
        own[back] = alone[which]
        chance = self.after(pair >> 32, pair & 0xFFFFFFFF, own)
        first = starts[:-1]
        return {"n_tokens": np.diff(starts), "n_known": np.add.reduceat((count > 0)[which].astype(np.int64), first),
                "base_score": np.add.reduceat(base[which], first), "score": np.add.reduceat(np.log10(chance)[back], first)}


def learn(texts: DataFrame, text_col: str = "text") -> PairModel:
    """Count the words and word pairs of all ``texts``; null texts count as empty ones.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text_col).alias("body"))
    total = texts.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    bits = max(4, int(total // FILE_BYTES).bit_length())
    folder = new_scratch_dir(spark, "ngrams")
    words = _learn_words(texts, folder, bits)
    if words.size >= 1 << 31:
        raise ValueError("more than 2^31 distinct words")
    model = PairModel(words, 1 << bits)

    def pairs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        distinct, which = np.unique(tokens_of(data, offsets)[0], return_inverse=True)
        number = words.find(distinct)[0][which]
        return np.concatenate([words.find(np.array([END]))[0], number[:-1]]) << 32 | number

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _counted((pairs_of(data, offsets) for b in batches for _, data, offsets in slices(b["body"])), lambda key: model.part_of(key >> 32))

    def store(rows: pa.Table) -> pa.Table:
        """Save a part's pairs; pass on how many of its words each word follows."""
        part = int(rows["bucket"][0].as_py())
        key, number = merged([np.frombuffer(b, np.int64) for b in rows["keys"].to_pylist()],
                             [np.frombuffer(b, np.uint32).astype(np.int64) for b in rows["counts"].to_pylist()])
        context, word = (key >> 32) - model.first_of(part), (key & 0xFFFFFFFF).astype(np.uint32)
        size = model.first_of(part + 1) - model.first_of(part)
        large = np.flatnonzero(number >= LARGE)
        kinds = np.stack([np.bincount(context[(number == c) if c < 3 else (number >= 3)], minlength=size) for c in (1, 2, 3)], axis=1)
        arrays = {"starts": np.searchsorted(context, np.arange(size + 1)), "followers": word, "counts": np.minimum(number, LARGE).astype(np.uint8),
                  "large_at": large, "large": number[large], "totals": np.bincount(context, number, minlength=size).astype(np.int64),
                  "kinds": kinds.astype(np.uint32)}
        files = [f"{name}={_save(folder, name, array)}" for name, array in arrays.items()]
        word, different = np.unique(word, return_counts=True)
        to = model.part_of(word.astype(np.int64))
        edges = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1], [True]]))
        return pa.table([
            pa.array([part, *to[edges[:-1]]], pa.int32()), pa.array([files, *[None] * (len(edges) - 1)], pa.list_(pa.string())),
            pa.array([[int((number == c).sum()) for c in (1, 2, 3, 4)], *[None] * (len(edges) - 1)], pa.list_(pa.int64())),
            pa.array([None, *(word[a:b].tobytes() for a, b in zip(edges, edges[1:]))], pa.binary()),
            pa.array([None, *(different[a:b].astype(np.uint32).tobytes() for a, b in zip(edges, edges[1:]))], pa.binary())],
            names=["part", "files", "kinds", "words", "counts"])

    def store_follows(rows: pa.Table) -> pa.Table:
        part = int(rows["part"][0].as_py())
        word, number = merged([np.frombuffer(b, np.uint32) for b in rows["words"].to_pylist()],
                              [np.frombuffer(b, np.uint32).astype(np.int64) for b in rows["counts"].to_pylist()])
        every = np.zeros(model.first_of(part + 1) - model.first_of(part), np.uint32)
        every[word.astype(np.int64) - model.first_of(part)] = number
        return pa.table({"part": pa.array([part], pa.int32()), "file": [_save(folder, "follows", every)],
                         "kinds": pa.array([[int((number == c).sum()) for c in (1, 2, 3, 4)]], pa.list_(pa.int64())),
                         "over": pa.array([int((number >= 3).sum())], pa.int64()), "total": pa.array([int(number.sum())], pa.int64())})

    (texts.mapInArrow(count, "bucket int, keys binary, counts binary").groupBy("bucket")
     .applyInArrow(store, "part int, files array<string>, kinds array<long>, words binary, counts binary").write.parquet(f"{folder}/pairs"))
    counted = spark.read.parquet(f"{folder}/pairs")
    parts = counted.where("files is not null").select("part", "files", "kinds").collect()
    follows = (counted.where("files is null").select("part", "words", "counts").groupBy("part")
               .applyInArrow(store_follows, "part int, file string, kinds array<long>, over long, total long").collect())
    model.pairs = {r.part: dict(f.split("=", 1) for f in r.files) for r in parts}
    model.follows = {r.part: r.file for r in follows}
    model.pair_discounts = discounts([sum(r.kinds[i] for r in parts) for i in range(4)])
    model.word_discounts = discounts(kinds := [sum(r.kinds[i] for r in follows) for i in range(4)])
    model.distinct_pairs = sum(r.total for r in follows)
    if model.distinct_pairs:
        model.spare = float(np.dot([kinds[0], kinds[1], sum(r.over for r in follows)], model.word_discounts[1:])) / model.distinct_pairs
    return model


def text_scores(spark: SparkSession, text: Column, model: PairModel) -> Column:
    """A struct of n_tokens, n_known, base_score and score; a null or empty text is a single end."""
    paths = [*model.words.hashes, *model.words.counts, *model.follows.values(), *(p for f in model.pairs.values() for p in f.values())]
    for path in filter(None, paths):
        if "://" in path and not path.startswith("file:"):
            spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(data, offsets) for _, data, offsets in slices(texts)]
        names = {"n_tokens": np.int64, "n_known": np.int64, "base_score": np.float64, "score": np.float64}
        return pa.StructArray.from_arrays([pa.array(np.concatenate([p[n] for p in parts]) if parts else np.zeros(0, k)) for n, k in names.items()],
                                          names=list(names))

    return score(text)
