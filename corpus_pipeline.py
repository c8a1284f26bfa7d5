"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage
before kept and ``sf_dir`` holds the tables that a stage may need besides. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chunkwise.llm import bpe, decontaminate, neardup, repeats, toxicity
from chunkwise.llm.jobs import tokenizer_path
from chunkwise.storage import new_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.learn(labelled, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates; rows without an id stay."""
    copies = neardup.near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has.

    A character that a cut runs through goes too. A document whose every byte
    was repeated stays as an empty one. Null texts stay null, and rows without an
    id stay as they are. Rows that share an id lose nothing to each other.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    cut = repeats.remove_repeats(docs.withColumn("text_is_null", F.col("text").isNull()), other_cols=(*others, "text_is_null"), whole_characters=True)
    row = {c: F.col("row").getField(c) for c in others}
    row["n_chars"] = F.when(F.size("removed") == 0, row["n_chars"]).otherwise(F.length("kept")).cast(docs.schema["n_chars"].dataType)
    row["text"] = F.when(~F.col("row.text_is_null"), F.col("kept"))
    row["doc_id"] = F.col("doc_id").cast(docs.schema["doc_id"].dataType)
    return cut.select(*[row[c].alias(c) for c in docs.columns]).unionAll(docs.where("doc_id is null"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its token ids."""
    return docs.withColumn("token_ids", bpe.token_ids(spark, F.col("text"), tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written to the shared folder first."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_scratch_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
