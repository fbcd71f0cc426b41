"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows belong to trees, such as one per language, and the roots of the trees are the leaves of one more
tree, whose root stands for the dataset. In a tree every two consecutive nodes of a level have a
node above them; a last one that is left over has one of its own.

Leaves are dealt to builders in aligned blocks of ``2**LEVELS``, and each builder appends its nodes to
a log in the order in which they are completed, which is postorder. The roots of the blocks are the
leaves of the next level's builders, until one block is left of every tree. Where a node lies in a log
follows from the number of nodes completed before it, so proofs are read from the logs without searching.

Defined results: null values count as ``-``; rows are ordered by id, null first, then by digest, so
repeated rows give one root whatever their order; without rows there is no root.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from geogrid.operators.sizing import broadcast_if_small
from geogrid.tables import materialize, read_table

LEVELS = 12
BYTES = 32


def written(value: Column) -> Column:
    """``value`` as it enters a digest: its length in bytes, a colon and its text; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """The leaf of a row."""
    return F.unhex(F.sha2(F.concat(*map(written, values)), 256))


def joined(*digests: bytes) -> bytes:
    """The digest above ``digests``, which are hashed as lower-case hexadecimal text."""
    return hashlib.sha256(b"".join(digests).hex().encode()).digest()


def height(leaves: int) -> int:
    """Levels above the leaves of a tree."""
    return (leaves - 1).bit_length()


def log_nodes(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes of ``levels`` levels over ``leaves``, in the order of their completion."""
    log: list[bytes] = []
    waiting: list[bytes] = []  # complete nodes that have no node above them yet, the largest first
    for n, leaf in enumerate(leaves, 1):
        log.append(leaf)
        waiting.append(leaf)
        while n % 2 == 0:
            n //= 2
            right = waiting.pop()
            waiting.append(joined(waiting.pop(), right))
            log.append(waiting[-1])
    last = None  # the incomplete node that ends a level
    for level in range(levels):
        below = [waiting.pop()] if len(leaves) >> level & 1 else []
        below += [last] if last else []
        if below:
            last = joined(*below)
            log.append(last)
    return log


def place(level: int, number: int, leaves: int) -> int:
    """Where the log over ``leaves`` leaves holds the node of that ``number`` in its level."""
    end = (number + 1) << level
    if end <= leaves:  # the log holds 2n - (ones in n) nodes when n leaves are in
        return 2 * (end - 1) - (end - 1).bit_count() + level
    whole = (leaves & -leaves).bit_length() - 1  # up to this level no node is incomplete
    return 2 * leaves - leaves.bit_count() + level - 1 - whole


def siblings(log: bytes, number: int, leaves: int, levels: int) -> bytes:
    """The nodes beside the path from a leaf up through ``levels`` levels."""
    found = []
    for level in range(levels):
        beside = (number >> level) ^ 1
        if beside << level < leaves:
            at = BYTES * place(level, beside, leaves)
            found.append(log[at : at + BYTES])
    return b"".join(found)


def climb(digest: bytes, number: int, nodes: int, path: bytes) -> tuple[bytes, bytes]:
    """The root that a leaf and the nodes beside its path give, and what is left of ``path``."""
    while nodes > 1:
        if number % 2 or number + 1 < nodes:
            beside, path = path[:BYTES], path[BYTES:]
            digest = joined(beside, digest) if number % 2 else joined(digest, beside)
        else:
            digest = joined(digest)
        number, nodes = number // 2, (nodes + 1) // 2
    return digest, path


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with the ``number`` of each in its ``tree`` by ``order``, and the ``nodes`` there.

    Rows are sorted in ranges, so a tree that holds most of them is spread over many tasks.
    """
    by = ["tree", *order, "_row"]
    rows = leaves.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    rows = materialize(rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_row", 33)))
    parts = rows.groupBy("tree", "_part").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = materialize(parts.select("tree", "_part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")))
    return rows.join(broadcast_if_small(parts), ["tree", "_part"]).withColumn("number", F.col("_row") + F.col("shift")).drop("_row", "_part", "shift")


def _own_levels(nodes: int) -> int:
    return min(LEVELS, height(nodes))


def built(leaves: DataFrame) -> list[DataFrame]:
    """The logs (tree, block, nodes, log, digest) over ``leaves`` (tree, number, nodes, digest), level by level.

    ``digest`` is the block's root, and ``nodes`` the number of leaves that its tree has on the block's level.
    """

    def build(block: pd.DataFrame) -> pd.DataFrame:
        nodes = int(block["nodes"].iloc[0])
        log = log_nodes(block.sort_values("number")["digest"].tolist(), _own_levels(nodes))
        return pd.DataFrame({"tree": [block["tree"].iloc[0]], "block": [int(block["number"].iloc[0]) >> LEVELS], "nodes": [nodes],
                             "log": [b"".join(log)], "digest": [log[-1]]})

    logs = []
    while True:
        dealt = leaves.select("tree", "number", "nodes", "digest").groupBy("tree", F.shiftright("number", LEVELS).alias("block"))
        logs.append(materialize(dealt.applyInPandas(build, "tree string, block long, nodes long, log binary, digest binary")))
        leaves = logs[-1].where(F.col("nodes") > 1 << LEVELS).select(
            "tree", F.col("block").alias("number"), F.ceil(F.col("nodes") / (1 << LEVELS)).alias("nodes"), "digest")
        if leaves.isEmpty():
            return logs


def proofs(leaves: DataFrame, log: DataFrame, above: DataFrame) -> DataFrame:
    """``leaves`` (tree, number, nodes, ...) with the ``path`` of nodes beside each one's way to the dataset's root.

    ``above``: (tree, block, path) of the blocks that ``log`` holds.
    """
    log = log.select("tree", "block", "log").join(broadcast_if_small(above), ["tree", "block"])
    schema = StructType([*leaves.schema.fields, StructField("path", BinaryType())])

    def read(own: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if own.empty:
            return own.assign(path=None)
        nodes, first = int(own["nodes"].iloc[0]), int(own["number"].iloc[0]) >> LEVELS << LEVELS
        here = min(nodes - first, 1 << LEVELS)
        log, path = block["log"].iloc[0], block["path"].iloc[0]
        return own.assign(path=[siblings(log, n - first, here, _own_levels(nodes)) + path for n in own["number"].tolist()])

    dealt = leaves.groupBy("tree", F.shiftright("number", LEVELS).alias("block"))
    return dealt.cogroup(log.groupBy("tree", "block")).applyInPandas(read, schema)


@dataclass
class Manifest:
    """The logs of a dataset's trees, and of the tree over them."""

    leaves: DataFrame  # tree, number, nodes, digest and the columns that came with them
    logs: list[DataFrame]
    trees: DataFrame  # name, tree_number, trees, subroot, path beside its way to the root
    root: bytes | None

    def proofs(self) -> DataFrame:
        """The leaves with the columns of their tree and the ``path`` of nodes beside their way to the root."""
        names = broadcast_if_small(self.trees.select(F.col("name").alias("tree"), "tree_number", "trees", "subroot"))
        above = self.trees.select(F.col("name").alias("tree"), "path")
        blocks = None
        for level in range(len(self.logs) - 1, -1, -1):
            # A tree of one block hangs under the tree of trees, a block of a larger one under the next level's blocks.
            log = self.logs[level]
            roots = log.where(F.col("nodes") <= 1 << LEVELS).select("tree", "block").join(broadcast_if_small(above), "tree")
            over = roots if blocks is None else roots.unionByName(blocks)
            if level == 0:
                return proofs(self.leaves, log, over).join(names, "tree")
            below = self.logs[level - 1].where(F.col("nodes") > 1 << LEVELS).select(
                "tree", F.col("block").alias("number"), F.ceil(F.col("nodes") / (1 << LEVELS)).alias("nodes"))
            blocks = materialize(proofs(below, log, over).select("tree", F.col("number").alias("block"), "path"))


def manifest(rows: DataFrame, order: list[str]) -> Manifest:
    """The manifest of ``rows`` (tree, digest, and any others), ordered by ``order`` in each tree.

    ``tree`` is a text that is never null; the trees are ordered by it.
    """
    leaves = numbered(rows, [*order, "digest"])
    logs = built(leaves)
    roots = logs[0].where(F.col("nodes") <= 1 << LEVELS)
    for log in logs[1:]:
        roots = roots.unionByName(log.where(F.col("nodes") <= 1 << LEVELS))
    top = numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top_logs = built(top)
    whole = Manifest(top, top_logs, None, None)
    nothing = top.sparkSession.createDataFrame([("", bytearray())], "name string, path binary")
    whole.trees = nothing.select("name", F.lit(0).alias("tree_number"), F.lit(1).alias("trees"), F.lit(None).cast("binary").alias("subroot"), "path")
    trees = whole.proofs().select("name", F.col("number").alias("tree_number"), F.col("nodes").alias("trees"), F.col("digest").alias("subroot"), "path")
    root = top_logs[-1].select("digest").first()
    return Manifest(leaves, logs, materialize(trees), bytes(root[0]) if root else None)


def climbed(leaf: str) -> Column:
    """The root that column ``leaf`` gives with a proof's columns: up its own tree, then up the tree of trees."""

    @F.pandas_udf("binary")
    def fold(leaves: pd.Series, number: pd.Series, nodes: pd.Series, tree_number: pd.Series, trees: pd.Series, path: pd.Series) -> pd.Series:
        found = []
        for digest, n, of, tree, forest, beside in zip(leaves, number.tolist(), nodes.tolist(), tree_number.tolist(), trees.tolist(), path):
            subroot, beside = climb(digest, n, of, beside)
            found.append(climb(subroot, tree, forest, beside)[0])
        return pd.Series(found, dtype="object")

    return fold(leaf, "number", "nodes", "tree_number", "trees", "path")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the corpus' root, after adding 1 to the length of a seventh of them."""
    docs = read_table(spark, tables_dir, "documents")
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0) & F.col("n_chars").isNotNull()
    digest = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    language = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))  # null first
    rows = docs.select("doc_id", language.alias("tree"), digest(F.col("n_chars")).alias("digest"),
                       F.when(tampered, digest(F.col("n_chars") + 1)).alias("changed"))
    found = manifest(materialize(rows), ["doc_id"])
    proved = found.proofs().withColumn("claimed", F.coalesce("changed", "digest"))
    folded = F.lower(F.hex(climbed("claimed")))
    root = F.lit(found.root.hex() if found.root else None)
    text = lambda column: F.lower(F.hex(column))
    return proved.select(
        "doc_id", text("digest").alias("leaf"), text("subroot").alias("subroot"), root.alias("root"),
        F.sha2(text("path"), 256).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
