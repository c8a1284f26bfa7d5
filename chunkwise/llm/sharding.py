"""Cut a corpus into shards of near equal size by sampled splitters.

Records are ordered by a hash of their text, so that equal texts lie next to
each other. A size-weighted sample of these keys gives the quantiles that cut
the key range into many small ranges of similar size; a range that turns out
overfull, because one text is repeated very often, is subdivided by record.
The exact sizes of all ranges then decide which run of ranges makes up each
shard. Everything is DataFrame operations; the table of ranges has a fixed
number of rows, whatever the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chunkwise.functions.search import range_of
from chunkwise.storage import new_scratch_dir

#: Key ranges for each shard; a shard's size is off by about one range.
RANGES_PER_SHARD = 128
#: Expected draws for each key range.
DRAWS_PER_RANGE = 40
#: Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def _unit_hash(*cols: Column) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def _splitters(sized: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of the keys, each key drawn in proportion to its record's size."""
    expected = F.col("size") * (DRAWS_PER_RANGE * ranges / max(total, 1))
    draws = F.floor(expected + _unit_hash(F.lit(17), "key", "doc")).cast("long")
    shares = F.lit([k / ranges for k in range(1, ranges)])
    cuts = (sized.select("key", draws.alias("draws")).where("draws > 0")
            .groupBy("key").agg(F.sum("draws").alias("draws"))
            .agg(F.percentile("key", shares, F.col("draws"))).first()[0])
    return sorted({int(c) for c in cuts or []})


def shard_by_size(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each record: its id, size, text_crc32, shard and slot.

    Shards are numbered from 0 and get near equal sums of ``size``, the UTF-8
    bytes of the text plus 8; a null text counts as empty. Slots number each
    shard's records from 0 without gaps. Equal texts stay in one shard unless
    they lie on a border or fill a range of their own. Ids may be null or
    repeated: every row gets a shard and a slot. An empty table gives no rows.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text_col), F.lit(""))
    folder = new_scratch_dir(spark, "shards")
    (docs.select(F.col(id_col).alias("doc"), (F.octet_length(body) + RECORD_OVERHEAD).cast("long").alias("size"),
                 F.crc32(body.cast("binary")).alias("crc"),
                 F.shiftrightunsigned(F.xxhash64(body), 12).alias("key"))  # 52 bits: exact as a double
     .write.parquet(folder))
    sized = spark.read.parquet(folder)
    total = sized.agg(F.sum("size")).first()[0] or 0
    ranges = n_shards * RANGES_PER_SHARD
    placed = sized.withColumn("range", range_of(F.col("key"), _splitters(sized, total, ranges)))

    target = max(total / ranges, 1.0)
    parts = (placed.groupBy("range").agg(F.sum("size").alias("filled"))
             .select("range", F.when(F.col("filled") > 2 * target, F.ceil(F.col("filled") / target)).otherwise(1).alias("parts")))
    placed = (placed.join(F.broadcast(parts), "range")
              .withColumn("part", F.pmod(F.xxhash64("doc", F.lit(5)), F.col("parts"))))

    cells = placed.groupBy("range", "part").agg(F.sum("size").alias("filled"), F.count(F.lit(1)).alias("records"))
    before = W.orderBy("range", "part").rowsBetween(W.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("filled").over(before), F.lit(0)) + F.col("filled") / 2
    cells = cells.withColumn("shard", F.least(F.floor(middle * n_shards / F.lit(max(total, 1))), F.lit(n_shards - 1)).cast("int"))
    in_shard = W.partitionBy("shard").orderBy("range", "part").rowsBetween(W.unboundedPreceding, -1)
    cells = cells.select("range", "part", "shard", F.coalesce(F.sum("records").over(in_shard), F.lit(0)).alias("first_slot"))

    in_cell = W.partitionBy("range", "part").orderBy("key", "doc")
    return (placed.withColumn("place", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(cells), ["range", "part"])
            .select(F.col("doc").alias(id_col), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("first_slot") + F.col("place")).cast("long").alias("slot")))
