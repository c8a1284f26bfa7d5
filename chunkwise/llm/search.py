"""The best documents for each of many queries, by an exact ranked search.

Terms are dealt to owners by how rare they are, and documents to shards, the
batches in which they are read. For each query and shard, a bundle carries the
scores found so far past one owner after the other, the rarest terms first.
Each owner adds what its terms contribute, in whole numbers, so the order of
additions does not matter. A bundle drops documents that even the most the
remaining terms can give would not lift among the shard's best; none of them
could be in the result. The shards' best are merged in the end.

An owner's stage brings the bundles and postings of one shard together in a
task, so no task grows with the number of documents, however common a term is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chunkwise.llm.words import NOT_WORD, hash_words, slices
from chunkwise.storage import new_scratch_dir

#: Share of the documents, at most, that hold a term of each owner but the last, who has the rest.
OWNER_SHARES = (0.01, 0.1)
#: Terms of queries that are searched for together.
BLOCK_TERMS = 200_000
#: Bits of a term's hash by which terms that no query has are left out early; so many bits are sent to each task.
FILTER_BITS = 22
#: More than a term's frequency in a document can ever give, before its weight.
MOST = 1_000_000

BUNDLE = "shard long, query int, docs array<int>, scores array<long>"


@dataclass(frozen=True)
class Postings:
    """Where terms occur: a row for each shard and term, and one without a term for each shard's documents."""

    rows: DataFrame
    documents: int
    terms: int


def _grouped(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, row, occurrences) for each term of a text, sorted by term; ``rows`` ascend."""
    order = np.argsort(words, kind="stable")
    words, rows = words[order], rows[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(new)
    return words[at], rows[at], np.diff(np.append(at, len(words)))


def _terms(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, row) in order of the texts, and the number of terms in each; ``wanted`` leaves terms out by their first bits."""
    found = []
    for row, data, offsets in slices(texts):
        words, first = hash_words(data, offsets, NOT_WORD)
        rows = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
        if wanted is not None:
            kept = wanted[words >> np.uint64(64 - FILTER_BITS)]
            words, rows = words[kept], rows[kept]
        found.append((words.view(np.int64), rows, np.diff(first)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, term): the distinct terms of each query; rows that share an id are one query."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows, _ = _grouped(*_terms(batch["body"])[:2])
            yield pa.record_batch({"query": batch["query"].take(pa.array(rows)), "term": pa.array(words)})

    source = queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("body"))
    return source.mapInArrow(terms, f"query {source.schema['query'].dataType.simpleString()}, term long").distinct()


def find_postings(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Postings:
    """Read all whole texts once and note where the ``terms`` occur, in the shared scratch folder.

    A few other terms are noted too; nothing is missing, however many terms there are.
    """
    spark = docs.sparkSession
    prefix = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[terms.select(prefix.alias("p")).distinct().toPandas()["p"].to_numpy(np.int64)] = True
    sent = spark.sparkContext.broadcast(np.packbits(wanted))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    source = source.withColumn("shard", F.monotonically_increasing_id())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.unpackbits(sent.value).astype(bool)
        for batch in batches:
            if not batch.num_rows:
                continue
            words, rows, lengths = _terms(batch["body"], own)
            words, rows, times = _grouped(words, rows)
            begins = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
            n, ends = len(begins), np.append(begins, [len(words), len(words) + len(lengths)]).astype(np.int32)
            yield pa.record_batch({
                "shard": pa.array(np.full(n + 1, batch["shard"][0].as_py())),
                "term": pa.concat_arrays([pa.array(words[begins]), pa.nulls(1, pa.int64())]),
                "docs": pa.ListArray.from_arrays(ends, pa.array(np.append(rows, np.arange(len(lengths))), pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(np.append(times, lengths), pa.int32())),
                "ids": pa.ListArray.from_arrays(np.array([0] * (n + 1) + [len(lengths)], np.int32), batch["id"])})

    folder = new_scratch_dir(spark, "postings")
    kind = source.schema["id"].dataType.simpleString()
    source.mapInArrow(read, f"shard long, term long, docs array<int>, counts array<int>, ids array<{kind}>").write.parquet(folder)
    rows = spark.read.parquet(folder)
    counts = rows.where("term is null").select(
        F.size(F.filter("counts", lambda n: n > 0)).alias("documents"),
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("terms")).agg(F.sum("documents"), F.sum("terms")).first()
    return Postings(rows, int(counts[0] or 0), int(counts[1] or 0))


def weighted_terms(terms: DataFrame, postings: Postings) -> DataFrame:
    """(query, term, weight, owner) for the terms that some document holds."""
    held = postings.rows.where("term is not null").groupBy("term").agg(F.sum(F.size("docs")).alias("df"))
    n = postings.documents
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2.0 * F.col("df") + 1))).cast("long")
    owner = sum((F.col("df") > F.lit(share * n)).cast("int") for share in OWNER_SHARES)
    return terms.join(held, "term").select("query", "term", weight.alias("weight"), owner.alias("owner"))


def _impacts(times: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What occurrences give before the weight: less for repeats, and less in longer documents."""
    long = 10 + (90 * documents * lengths) // max(terms, 1)
    return (1_000_000_000 * times) // (1000 * times + 8 * long)


def may_still_win(scores: np.ndarray, to_come: int, wanted: int) -> np.ndarray:
    """Where a score is above 0 and could, with all that is ``to_come``, be among the ``wanted`` best."""
    kept = scores > 0
    if len(scores) > wanted:
        kept &= scores + to_come >= np.partition(scores, -wanted)[-wanted]
    return np.flatnonzero(kept)


def _search_block(postings: Postings, terms: DataFrame, wanted: int) -> DataFrame:
    """(query, id, score): each shard's best documents for the queries in ``terms``."""
    spark = terms.sparkSession
    rows = terms.collect()  # one block of queries, of bounded size
    names = sorted({r.query for r in rows}, key=lambda q: (q is not None, q))
    number = {q: i for i, q in enumerate(names)}
    owners = len(OWNER_SHARES) + 1
    uses: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(owners)]
    to_come = np.zeros((owners, len(names)), np.int64)
    for r in rows:
        uses[r.owner].setdefault(r.term, []).append((number[r.query], r.weight))
        to_come[:r.owner, number[r.query]] += r.weight * MOST
    sent = spark.sparkContext.broadcast((uses, to_come))
    documents, all_terms = postings.documents, postings.terms

    def added(owner: int, carried: pa.Table, found: pa.Table) -> dict[int, np.ndarray]:
        """Every document's score for each query, with what this owner's terms contribute."""
        terms = found["term"].to_pylist()
        docs, counts = found["docs"].combine_chunks(), found["counts"].combine_chunks()
        lengths = np.asarray(counts[terms.index(None)].values, dtype=np.int64)
        scores = defaultdict(lambda: np.zeros(len(lengths), np.int64))
        for bundle in carried.select(["query", "docs", "scores"]).to_pylist():
            scores[bundle["query"]][bundle["docs"]] = bundle["scores"]
        for i, term in enumerate(terms):
            if term is not None:
                at = np.asarray(docs[i].values)
                impacts = _impacts(np.asarray(counts[i].values, dtype=np.int64), lengths[at], documents, all_terms)
                for query, weight in sent.value[0][owner][term]:
                    scores[query][at] += weight * impacts
        return scores

    def pass_on(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def bundles(carried: pa.Table, found: pa.Table) -> pa.Table:
            scores = added(owner, carried, found)
            kept = {q: may_still_win(s, int(sent.value[1][owner, q]), wanted) for q, s in scores.items()}
            return pa.table({"shard": pa.array([found["shard"][0].as_py()] * len(kept), pa.int64()), "query": pa.array(kept, pa.int32()),
                             "docs": pa.array(kept.values(), pa.list_(pa.int32())),
                             "scores": pa.array([scores[q][at] for q, at in kept.items()], pa.list_(pa.int64()))})
        return bundles

    def select(carried: pa.Table, found: pa.Table) -> pa.Table:
        """The shard's best documents, equal scores by ascending id."""
        ids = found["ids"].combine_chunks()[found["term"].to_pylist().index(None)].values
        order = pc.rank(ids, "ascending", null_placement="at_start", tiebreaker="first").to_numpy()
        queries, places, best = [], [], []
        for query, scores in added(owners - 1, carried, found).items():
            at = may_still_win(scores, 0, wanted)
            at = at[np.lexsort((order[at], -scores[at]))[:wanted]]
            queries.append(np.full(len(at), query))
            places.append(at)
            best.append(scores[at])
        none = [np.zeros(0, np.int64)]
        return pa.table({"number": pa.array(np.concatenate(queries + none), pa.int32()), "id": ids.take(pa.array(np.concatenate(places + none))),
                         "score": pa.array(np.concatenate(best + none))})

    # The owners' terms are those of one block of queries, so their table may go to every task.
    owned = postings.rows.join(F.broadcast(terms.select("term", "owner").distinct()), "term", "left")
    bundles = spark.createDataFrame([], BUNDLE)
    result = f"number int, id {postings.rows.schema['ids'].dataType.elementType.simpleString()}, score long"
    for owner in range(owners):
        met = owned.where((F.col("owner") == owner) | F.col("term").isNull()).select("shard", "term", "docs", "counts", "ids")
        last = owner == owners - 1
        bundles = bundles.groupBy("shard").cogroup(met.groupBy("shard")).applyInArrow(select if last else pass_on(owner), result if last else BUNDLE)
    queries = spark.createDataFrame(list(enumerate(names)), f"number int, query {terms.schema['query'].dataType.simpleString()}")
    return bundles.join(F.broadcast(queries), "number").select("query", "id", "score")


def search(docs: DataFrame, queries: DataFrame, wanted: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(``query_id_col``, rank, ``id_col``, score): the ``wanted`` best documents for each query.

    Terms are runs of letters and digits, with A-Z as a-z; every character
    beyond ASCII counts as a letter. A document's score grows with the number
    and rarity of the query's terms in it and falls with its length. Only
    documents that hold a term are results, so a query may have fewer than
    ``wanted`` or none. Equal scores are ordered by ascending id. Null and empty texts hold
    nothing. Repeated documents are results of their own; rows of ``queries``
    that share an id are one query with the terms of all. Terms are told apart
    by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = new_scratch_dir(spark, "query-terms")
    query_terms(queries, query_id_col, query_text_col).write.parquet(f"{folder}/all")
    terms = spark.read.parquet(f"{folder}/all")
    postings = find_postings(docs, terms, id_col, text_col)
    weighted_terms(terms, postings).write.parquet(f"{folder}/weighted")
    terms = spark.read.parquet(f"{folder}/weighted")
    blocks = terms.count() // BLOCK_TERMS + 1
    found = None
    for b in range(blocks):
        part = _search_block(postings, terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == b), wanted)
        found = part if found is None else found.unionAll(part)
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted).select(
        F.col("query").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
