"""Mixing sources to target weights with a hypergeometric splitting tree.

Every source is permuted by a hash and cut into blocks, and takes whole passes over its blocks
plus a part of one more, so that its words meet its target. In a small source one document can be more than that
part; there, single documents from all over the source make up what the whole blocks leave open. The number of block takes that each
source owes is then split among the output shards: a node of a binary tree deals its takes to its
two halves by a multivariate hypergeometric draw, down to single shards. A shard so receives an
exact quota of every source, fills it with the next blocks of the source's permuted order, which
no other shard gets in that pass, and shuffles its own rows.

Only one row per source and block number reaches the driver, with the size of one of the block's documents;
documents stay where they are.

Defined results: null texts have no words; sources are ordered by code point with null last; a
source without words takes nothing; repeated rows are separate documents; an empty table gives
an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geogrid.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
MOST_PASSES = 3
BLOCKS = 256
SHARDS = 64
SEED = 17
NEAR = 0.002  # share of a target that may stay open when single documents fill it


def word_count(text: Column) -> Column:
    """Stretches between ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], most: int = MOST_PASSES) -> list[float]:
    """Words to take of each source: shares by the weights 1, 2, 3, 1, ... of all words.

    A source gives at most ``most`` times its size; what it can't give is shared by weight
    among the others, until none is above.
    """
    size = np.asarray(sizes, dtype=float)
    weight = np.arange(len(size)) % 3 + 1.0
    target = np.zeros(len(size))
    free = np.ones(len(size), dtype=bool)
    while free.any():
        left = size.sum() - target[~free].sum()
        target[free] = left * weight[free] / weight[free].sum()
        above = free & (target > most * size)
        if not above.any():
            break
        target[above] = most * size[above]
        free &= ~above
    return target.tolist()


def split_quotas(quotas: Sequence[int], shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's block takes to ``shards`` shards of nearly equal total."""
    quotas = np.asarray(quotas, dtype=np.int64)
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    part = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.vstack([split_quotas(part, half, rng), split_quotas(quotas - part, shards - half, rng)])


def filling(sizes: np.ndarray, words: float) -> tuple[list[int], float]:
    """Places in ``sizes`` that together come close to ``words`` without passing it, and what stays open."""
    order = [i for i in np.argsort(-sizes, kind="stable").tolist() if 0 < sizes[i] <= words]
    best: tuple[list[int], float] = ([], float(words))
    for start in range(len(order)):  # the largest first, then without the largest, and so on
        chosen, left = [], float(words)
        for i in order[start:]:
            if sizes[i] <= left:
                chosen.append(i)
                left -= sizes[i]
        if left < best[1]:
            best = chosen, left
        if best[1] < 1:
            break
    return best


def mix(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, source: str = "source", key: str = "doc_id",
        text: str = "text") -> DataFrame:
    """Per document, how often the mix takes it and into which shards.

    Adds ``mix_size`` and ``mix_source_size`` (words), ``mix_target`` (words wanted of the source)
    and ``mix_shards`` (one shard number per take) to ``docs``; ``shuffled`` lays the takes out.
    """
    spark = docs.sparkSession
    place = F.xxhash64(F.col(key), F.lit(seed))
    sized = docs.withColumns({"mix_size": word_count(F.col(text)), "_place": place,
                              "_block": F.pmod(place, F.lit(BLOCKS)).cast("int")})
    single = F.min(F.when(F.col(key).isNotNull(), F.struct("_place", "mix_size")))
    blocks = sized.groupBy(F.col(source).alias("_source"), "_block").agg(F.sum("mix_size").alias("words"), single.alias("single")).collect()
    by_source: dict[str | None, np.ndarray] = {}
    singles: dict[str | None, tuple[np.ndarray, np.ndarray]] = {}  # place and size of one document per block
    for b in blocks:
        by_source.setdefault(b["_source"], np.zeros(BLOCKS, dtype=np.int64))[b["_block"]] = b["words"]
        if b["single"]:
            places, words = singles.setdefault(b["_source"], (np.zeros(BLOCKS, dtype=np.int64), np.zeros(BLOCKS, dtype=np.int64)))
            places[b["_block"]], words[b["_block"]] = b["single"]
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [int(by_source[s].sum()) for s in names]
    wanted = targets(sizes)

    rng = np.random.default_rng(seed)
    takes, orders, partial, fillers = [], [], [], []
    for name, size, target in zip(names, sizes, wanted):
        order = rng.permutation(BLOCKS)
        passes = min(int(target // size), MOST_PASSES) if size else 0
        rest = target - passes * size
        ends = np.cumsum(by_source[name][order])
        whole = int(np.searchsorted(ends, rest, side="right")) if rest > 0 else 0
        # the block after the last whole one gives only its first documents
        part = rest - (ends[whole - 1] if whole else 0) if whole < BLOCKS else 0.0
        fill = []
        if part > 0 and name in singles and singles[name][1].any():
            open_blocks = order if passes + 1 < MOST_PASSES else order[whole:]
            words = singles[name][1]
            fill, left = filling(words[open_blocks], part)
            # A part of a block misses its words by up to half a document.
            fill = open_blocks[fill].tolist() if left <= max(NEAR * target, words[words > 0].mean() / 2) else []
        fillers.append(fill)
        takes.append(passes * BLOCKS + whole + (part > 0))
        orders.append(order)
        partial.append((whole, float(part), passes))
    quota = split_quotas(takes, shards, rng) if names else np.zeros((shards, 0), dtype=np.int64)
    shard_of = [np.repeat(np.arange(shards), quota[:, i]) for i in range(len(names))]
    rows = []
    for i, name in enumerate(names):
        whole, part, passes = partial[i]
        for position, block in enumerate(orders[i].tolist()):
            own = shard_of[i][position::BLOCKS].tolist()
            cut = part if position == whole and len(own) > passes else None
            if cut is not None and fillers[i]:  # single documents take its place, and its shard
                cut, own = None, own[:-1]
            single = int(singles[name][0][block]) if block in fillers[i] else None
            rows.append((name, block, sizes[i], wanted[i], own, cut, single, int(shard_of[i][-1]) if single is not None else None))
    plan = spark.createDataFrame(rows, "_s string, _b int, mix_source_size long, mix_target double, _shards array<int>, _cut double, _single long, _extra int")
    joined = sized.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col("_s")) & (F.col("_block") == F.col("_b")))
    once_more = F.when(F.col("_single") == F.col("_place"), F.concat("_shards", F.array("_extra"))).otherwise(F.col("_shards"))
    # Only documents of a source's last, partly taken block need an order: one in BLOCKS.
    before = Window.partitionBy("_s", "_b").orderBy("_place", key).rowsBetween(Window.unboundedPreceding, -1)
    cut = joined.where("_cut is not null").withColumn("_before", F.coalesce(F.sum("mix_size").over(before), F.lit(0)))
    last = F.when(F.col("_before") + F.col("mix_size") / 2 <= F.col("_cut"), F.col("_shards")).otherwise(
        F.slice("_shards", F.lit(1), F.size("_shards") - 1))
    kept = [*docs.columns, "mix_size", "mix_source_size", "mix_target"]
    whole = joined.where("_cut is null").select(*kept, once_more.alias("mix_shards"))
    return whole.unionAll(cut.select(*kept, last.alias("mix_shards")))


def shuffled(mixed: DataFrame, seed: int = SEED, key: str = "doc_id") -> DataFrame:
    """One row per take, grouped by shard and shuffled within it; the ``mix_`` columns go."""
    rows = mixed.select("*", F.posexplode("mix_shards").alias("_pass", "_shard"))
    order = F.xxhash64(F.col(key), F.col("_pass"), F.lit(seed))
    laid = rows.repartition("_shard", F.pmod(order, F.lit(16))).sortWithinPartitions("_shard", order)
    return laid.select(*[c for c in mixed.columns if not c.startswith("mix_")])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return mix(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.size("mix_shards") * F.col("mix_size")).alias("taken"))
