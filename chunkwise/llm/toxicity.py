"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word beginnings, hashed into a fixed
number of terms. Besides a weight for each term, the model learns a short
vector for each; the dot product of two terms' vectors is the weight of having
both, such as an insult and the mention of a group, which a sum of single
weights cannot express.

The model is fitted on Spark's driver, on a sample of labelled rows with a
fixed upper bound, and its size is fixed too. Scoring covers every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm.words import NOT_WORD, hash_words, slices

#: Labelled rows to learn from, at most.
SAMPLE_ROWS = 16_000
#: Hashed terms, as a power of two.
TERM_BITS = 18
#: Length of a term's vector.
FACTORS = 4
#: Bytes of a word that make up its beginnings, so that inflected forms share a term; 0 is the whole word.
BEGINNINGS = (0, 6, 4)
#: How clearly a term's share of toxic texts must differ from the average for the model to use it (chi-squared).
CLEAR = 12.0


def term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, end to end, and where each text's begin."""
    terms, counts = [], []
    for _, data, offsets in slices(texts):
        rows = len(offsets) - 1
        found = []
        for kind, prefix in enumerate(BEGINNINGS):
            words, first = hash_words(data, offsets, NOT_WORD, prefix)
            term = (words * np.uint64(2 * kind + 1) >> np.uint64(64 - TERM_BITS)).astype(np.int64)
            found.append(np.repeat(np.arange(rows), np.diff(first)) << TERM_BITS | term)
        both = np.unique(np.concatenate(found))
        terms.append((both & (1 << TERM_BITS) - 1).astype(np.int32))
        counts.append(np.bincount(both >> TERM_BITS, minlength=rows))
    starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
    return np.concatenate(terms) if terms else np.zeros(0, np.int32), starts.astype(np.int64)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` for each text; 0 for one without terms."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]))
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        out[full] = np.add.reduceat(values, starts[full], axis=0)
    return out


@dataclass
class FactorizationMachine:
    """Single weights and pairwise vectors of hashed terms."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The chance, from 0 to 1, that each text is toxic."""
        v = self.vectors[terms]
        pairs = (_sums(v, starts) ** 2 - _sums(v ** 2, starts)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + _sums(self.weights[terms], starts) + pairs, -30, 30)))


def telling_terms(terms: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each hashed term, whether its texts are toxic clearly more or less often than others."""
    size, share = 1 << TERM_BITS, labels.mean() if len(labels) else 0.0
    texts = np.bincount(terms, minlength=size)
    toxic = np.bincount(terms, np.repeat(labels, np.diff(starts)), minlength=size)
    spread = np.maximum(texts * share * (1 - share), 1e-9)
    return ((toxic - texts * share) ** 2 / spread >= CLEAR) & (texts >= 3)


def fit(terms: np.ndarray, starts: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 256,
        rate: float = 0.1, shrink: float = 1e-4, seed: int = 1) -> FactorizationMachine:
    """Learn from texts with labels 0 and 1 by stochastic gradient steps of adaptive size.

    Terms that tell nothing keep weights of zero, so chance does not add up in long texts.
    """
    random = np.random.default_rng(seed)
    size = 1 << TERM_BITS
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3))
    telling = telling_terms(terms, starts, labels)
    kept = telling[terms]
    starts = np.concatenate([[0], np.cumsum(kept)])[starts]
    terms = terms[kept]
    vectors = random.normal(0, 1e-2, (size, FACTORS)) * telling[:, None]
    model = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), vectors)
    seen = np.full((size, 1 + FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            length = starts[rows + 1] - starts[rows]
            own = np.concatenate([[0], np.cumsum(length)])
            picked = terms[np.arange(own[-1]) - np.repeat(own[:-1] - starts[rows], length)]
            error = np.repeat(model.scores(picked, own) - labels[rows], length)
            v = model.vectors[picked]
            others = np.repeat(_sums(v, own), length, axis=0) - v
            distinct, which = np.unique(picked, return_inverse=True)
            slopes = np.stack([np.bincount(which, error), *(np.bincount(which, error * others[:, f]) for f in range(FACTORS))], axis=1)
            slopes += shrink * np.column_stack([model.weights[distinct], model.vectors[distinct]])
            seen[distinct] += slopes ** 2
            steps = rate * slopes / np.sqrt(seen[distinct])
            model.weights[distinct] -= steps[:, 0]
            model.vectors[distinct] -= steps[:, 1:] / 4
    return model


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit a model on the texts of labelled documents.

    At most ``sample_rows`` labels are used, picked by a hash of their id. Rows
    without an id or a label are left out; without any labelled text, the model
    gives every text the same low score.
    """
    chosen = (labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("doc"), "doc", "label").limit(sample_rows))

    @F.arrow_udf("array<int>")
    def terms_of(texts: pa.Array) -> pa.Array:
        terms, starts = term_sets(texts)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(terms, pa.int32()))

    rows = (docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body")).join(F.broadcast(chosen), "doc")
            .select("doc", "label", terms_of("body").alias("terms")).toArrow().sort_by("doc"))
    lists = rows["terms"].combine_chunks()
    lengths = np.asarray(lists.value_lengths()) if len(lists) else np.zeros(0, np.int64)
    return fit(np.asarray(lists.flatten()), np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64), np.asarray(rows["label"]))


def toxicity(spark: SparkSession, text: Column, model: FactorizationMachine) -> Column:
    """A column of scores from 0 to 1; null and empty texts get the model's base rate."""
    shared = spark.sparkContext.broadcast(FactorizationMachine(model.bias, model.weights.astype("f4"), model.vectors.astype("f4")))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for row, _, offsets in slices(texts):
            parts.append(shared.value.scores(*term_sets(texts.slice(row, len(offsets) - 1))))
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score(text)
