"""Ready-made jobs over a folder of Parquet tables, one for each operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chunkwise.functions.search import range_of
from chunkwise.llm import bpe, chat, credentials, decontaminate, fingerprints, neardup, ngram, repeats, search, sharding, toxicity, webtext


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and what they decode to, as digests."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.round_trip(spark, F.col("text"), tokenizer_path()).alias("coded"))
    return coded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, edits allowed."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones have."""
    cut = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to; its first one is kept."""
    grouped = neardup.near_duplicates(_table(spark, data_dir, "documents"), similarity=0.85)
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log chances of every document, under a model of the words of six sevenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = ngram.learn(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), ngram.text_scores(spark, F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.words.tokens).cast("long").alias("train_tokens"),
                         "s.base_score", "s.score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return webtext.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with legal roles, as pieces of rendered chat."""
    return chat.format_chats(_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    sharded = sharding.shard_by_size(_table(spark, data_dir, "documents"), 24)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def _with_next(docs: DataFrame, ranges: int = 512) -> DataFrame:
    """Each document with the next one's columns, by descending id; the first follows the last.

    Ids are cut into ranges, so that no task sees all documents. The first of
    each range is also a guest at the end of the range before it.
    """
    shares = [k / ranges for k in range(1, ranges)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", F.lit(shares), 10_000)).first()[0] or []))
    docs = docs.withColumn("range", range_of(F.col("doc_id"), cuts))
    firsts = sorted(docs.groupBy("range").agg(F.max("doc_id").alias("first")).collect())
    hosts = [r.range for r in firsts[1:] + firsts[:1]]
    guest = F.get(F.lit(hosts or [0]), F.array_position(F.lit([r.first for r in firsts] or [0]), F.col("doc_id")).cast("int") - 1)
    seats = docs.select("*", F.posexplode(F.array_compact(F.array("range", guest))).alias("guest", "seat"))
    down = W.partitionBy("seat").orderBy("guest", F.desc("doc_id"))
    following = [F.lead(c).over(down).alias(f"next_{c}") for c in docs.columns if c != "range"]
    return seats.select("*", *following).where("guest = 0")


def _hex(hashes: Column) -> Column:
    return F.concat_ws("-", F.transform(hashes, lambda h: F.hex(h)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, and how alike they are.

    In the copy, the second half is replaced by the beginning of the next
    document by descending id.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.band_lexicon(docs)
    marked = docs.withColumn("lexicon", lexicon).select("doc_id", "text", fingerprints.fingerprint(F.col("text"), F.col("lexicon")).alias("own"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    changed = (_with_next(marked).withColumn("edited", edited).withColumn("lexicon", lexicon)
               .withColumn("changed", fingerprints.fingerprint(F.col("edited"), F.col("lexicon"))))
    return changed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        _hex(F.col("own")).alias("fingerprint"), _hex(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next_own")).alias("near_next"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets each document holds, and where they are."""
    found = _table(spark, data_dir, "documents").select("doc_id", credentials.secret_spans(F.col("text")).alias("s"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("s", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("s")).alias("spans"))
