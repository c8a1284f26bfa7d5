"""Merkle manifests: one digest for a dataset, and a proof for each of its rows.

The rows of a group, such as a source, are the leaves of a tree. Every
``ARITY`` neighbours are hashed into one node, the last ones also if they are
fewer, until one node remains. The groups' roots, in order, are the leaves of
one more tree, whose root stands for the dataset. The siblings along the way
from a row to the root prove that the row belongs to it.

Trees are cut into blocks of ``BLOCK_RISES`` hashings, which begin at multiples
of a full block's leaves; the roots of a layer of blocks are the leaves of the
next layer. A task holds one block, however large a group is. Inside a block,
nodes lie in van Emde Boas order: the upper half of the levels first, then each
subtree below it, both laid out by the same rule. A way through the tree so
stays within few stretches of memory at every scale, and ``address`` finds any
node by arithmetic alone, both for building and for reading siblings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chunkwise.storage import new_scratch_dir

#: Neighbours that are hashed together.
ARITY = 3
#: Hashings from the leaves of a full block to its root.
BLOCK_RISES = 7

STEPS = "array<struct<before:string,after:string>>"


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels."""
    return (ARITY**levels - 1) // (ARITY - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes ``index`` of a depth lie in a tree of ``levels`` levels."""
    base = np.zeros(len(index), dtype=np.int64)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels -= upper
        depth -= upper
        subtree, index = np.divmod(index, ARITY**depth)
        base += tree_size(upper) + subtree * tree_size(levels)
    return base


def rises(width: int) -> int:
    """Hashings until ``width`` neighbours are one."""
    n = 0
    while ARITY**n < width:
        n += 1
    return n


def _widths(leaves: int, n_rises: int) -> list[int]:
    """Nodes of each depth, from the root down to the leaves."""
    return [-(-leaves // ARITY**(n_rises - depth)) for depth in range(n_rises + 1)]


def build_block(leaves: list[str], n_rises: int) -> bytes:
    """The digests of a block's nodes, in van Emde Boas order; places without a node are zero."""
    levels = n_rises + 1
    store = np.zeros((tree_size(levels), 32), dtype=np.uint8)
    row = leaves
    for depth in range(n_rises, -1, -1):
        if depth < n_rises:
            row = [hashlib.sha256("".join(row[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(row), ARITY)]
        store[address(depth, np.arange(len(row)), levels)] = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
    return store.tobytes()


def block_steps(store: bytes, leaves: int, n_rises: int) -> list[tuple[list[str], list[str]]]:
    """For each hashing from the leaves up: the siblings before and after each node, as joined text."""
    nodes = np.frombuffer(store, np.uint8).reshape(-1, 32)
    widths, steps = _widths(leaves, n_rises), []
    for depth in range(n_rises, 0, -1):
        digests = nodes[address(depth, np.arange(widths[depth]), n_rises + 1)].tobytes().hex()
        runs = [digests[i:i + 64 * ARITY] for i in range(0, len(digests), 64 * ARITY)]
        at = [64 * (i % ARITY) for i in range(widths[depth])]
        steps.append(([runs[i // ARITY][:a] for i, a in enumerate(at)], [runs[i // ARITY][a + 64:] for i, a in enumerate(at)]))
    return steps


def _grow(nodes: DataFrame, block_rises: int) -> list[tuple[DataFrame, DataFrame]]:
    """(nodes, blocks) of each layer, from the leaves up; ``nodes`` has tree, place, width and digest.

    A block has ``n_rises`` hashings, and ``top`` says whether it ends in the tree's root.
    """
    spark, layers, full = nodes.sparkSession, [], ARITY**block_rises

    def store(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        n_rises = min(block_rises, rises(width))
        built = build_block(table.sort_by("place")["digest"].to_pylist(), n_rises)
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "width": table["width"][:1],
                         "top": pa.array([width <= full]), "n_rises": pa.array([n_rises], pa.int32()),
                         "leaves": pa.array([len(table)], pa.int32()), "store": pa.array([built], pa.binary())})

    widest = nodes.agg(F.max("width")).first()[0] or 0
    while True:
        nodes, folder = nodes.withColumn("block", F.expr(f"place div {full}")), new_scratch_dir(spark, "blocks")
        (nodes.select("tree", "block", "place", "width", "digest").groupBy("tree", "block")
         .applyInArrow(store, "tree string, block long, width long, top boolean, n_rises int, leaves int, store binary").write.parquet(folder))
        blocks = spark.read.parquet(folder)
        layers.append((nodes, blocks))
        if widest <= full:
            return layers
        widest = -(-widest // full)
        nodes = blocks.where("not top").select(
            "tree", F.col("block").alias("place"), F.expr(f"(width + {full - 1}) div {full}").alias("width"),
            _root_digest().alias("digest"))


def _root_digest() -> Column:
    """A block's root is its first node."""
    return F.lower(F.hex(F.substring("store", 1, 32)))


def _roots(layers: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(tree, root) of each tree."""
    tops = [blocks.where("top").select("tree", _root_digest().alias("root")) for _, blocks in layers]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionAll(top)
    return out


def _descend(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``nodes`` with the steps to the last root, and all roots on the way; ``blocks`` has each block's own in ``above`` and ``roots``."""
    kind = T.StructType([*nodes.schema.fields, *T._parse_datatype_string(f"roots array<string>, steps {STEPS}").fields])
    schema = to_arrow_schema(kind)

    def steps(own: pa.Table, block: pa.Table) -> pa.Table:
        if not len(own):
            return schema.empty_table()
        row = block.to_pylist()[0]
        n_rises = row["n_rises"]
        inner = block_steps(row["store"], row["leaves"], n_rises)
        above = [[s["before"] for s in row["above"]], [s["after"] for s in row["above"]]]
        first = own["place"].to_numpy().min()
        places = (own["place"].to_numpy() - first).tolist()
        sides = []
        for side in (0, 1):
            sides.append(pa.array([text for p in places for text in
                                   [*(inner[k][side][p // ARITY**k] for k in range(n_rises)), *above[side]]], pa.string()))
        length = n_rises + len(above[0])
        fields = list(schema.field("steps").type.value_type)
        flat = pa.StructArray.from_arrays(sides, fields=fields)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * length, pa.int32()), flat, type=schema.field("steps").type)
        roots = pa.array([row["roots"]] * len(places), schema.field("roots").type)
        return pa.Table.from_arrays([*own.columns, roots, listed], schema=schema)

    return nodes.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(steps, kind)


def _prove(layers: list[tuple[DataFrame, DataFrame]], above: DataFrame) -> DataFrame:
    """The leaves with their steps, inside their tree and then ``above`` it: (tree, above, roots)."""
    passed = None
    for nodes, blocks in reversed(layers):
        upper = blocks.where("top").join(above, "tree").select(
            "tree", "block", "above", F.concat(F.array(_root_digest()), "roots").alias("roots"))
        if passed is not None:
            upper = upper.unionAll(passed)
        reached = _descend(nodes, blocks.join(upper, ["tree", "block"]))
        passed = reached.select("tree", F.col("place").alias("block"), F.col("steps").alias("above"), "roots")
    return reached


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, rank, digest, ...) with their place in the tree and its width.

    Rows are dealt by ranges of tree and rank, so a large tree is spread over
    many tasks; a row's place is its place in the range plus the rows before.
    """
    folder = new_scratch_dir(rows.sparkSession, "leaves")
    rows.repartitionByRange("tree", "rank", "digest").withColumn("part", F.spark_partition_id()).write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    before = W.partitionBy("tree").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "tree", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(W.partitionBy("tree")).alias("width"))
    inside = F.row_number().over(W.partitionBy("tree", "part").orderBy("rank", "digest")) - 1
    return (rows.join(parts, ["tree", "part"]).withColumn("place", (F.col("before") + inside).cast("long"))
            .drop("part", "before"))


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def prove_rows(rows: DataFrame, digest: str, group: str, order: str, block_rises: int = BLOCK_RISES) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, in new columns.

    ``digest`` holds each row's digest as lowercase hex text. The rows of a
    ``group`` ascend by ``order``, and groups by the bytes of their text, both
    with null first. Rows with equal order ascend by digest; repeated rows are
    leaves of their own. ``proof`` lists, from the row up to the root, the
    joined digests of the siblings before and after it. No rows give no rows.
    Columns of ``rows`` called ``subroot``, ``root`` or ``proof`` are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A group's name in the tree keeps null apart from text, and first.
    named = F.when(F.col(group).isNull(), F.lit("-")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = _placed(rows.select(named.alias("tree"), F.col(order).alias("rank"), F.col(digest).alias("digest"),
                                 F.struct(*[F.col(c) for c in kept]).alias("row")))
    layers = _grow(leaves, block_rises)
    groups = _roots(layers).select(F.lit("").alias("tree"), F.col("tree").alias("rank"), F.col("root").alias("digest"))
    top = _grow(_placed(groups), block_rises)
    start = _roots(top).select("tree", F.array().cast(STEPS).alias("above"), F.array().cast("array<string>").alias("roots"))
    above = _prove(top, start).select(F.col("rank").alias("tree"), F.col("steps").alias("above"), "roots")
    return _prove(layers, above).select(
        "row.*", F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), F.col("steps").alias("proof"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)
