"""Near-duplicate documents by an exact Jaccard join of their word shingles.

A document is the set of its distinct five-word shingles; two documents link when the sets'
Jaccard similarity is at least 0.8, and linked documents form a component. The join treats small
and large sets differently:

* **Equal sets** are one class, and only its representative is joined.
* **Small sets** list the subsets of exactly the size that a link with a partner needs. Sharing
  one proves the link, so its holders are linked in a star, without comparing pairs.
* **Large sets** are looked up in inverted lists. Shingles are ordered by how common they are in
  the corpus, and only the first ones of each set, of which a partner must share one, enter the
  lists. What sets a copy apart from its group comes first, what the group shares comes last.

A set counts as small while listing its subsets costs less than its share of the lists.

Lists are scanned twice. First every set is compared with the one set that leads most of its lists,
which joins large groups of copies with one comparison per member. Then all pairs of a list that
are still in different components, and whose sizes and positions allow a link, are compared
exactly. No pair that could join two components is left out.

Links are then counted inside the components, as no link leaves one. The members of a component are
dealt to blocks, and every pair of blocks is compared on its own by a product of 0/1 matrices, so a
large component is spread over many tasks and its pairs never become rows.

Defined results: null texts and texts without words have no shingles and link with nothing;
repeated texts link; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geogrid.operators.components import components
from geogrid.llm.shingles import shingle_rows, word_hashes
from geogrid.llm.words import slices
from geogrid.operators.sizing import broadcast_if_small
from geogrid.tables import fresh_path, materialize, read_table

# Similarity of at least SHARE / WHOLE.
SHARE, WHOLE = 4, 5
# Shingles are counted in 2**SLOT_BITS slots by the leading bits of their hashes, so the table of
# counts has one size for any corpus. Any table gives right results; it only orders the shingles.
SLOT_BITS = 18
# What one entry of an inverted list costs, relative to one listed subset: it is compared.
LIST_COST = 8

# Members of a block of a component. Blocks are small until there are BLOCKS of them, then they grow up to
# LARGE_BLOCK members, since each member is sent once for every block.
BLOCK, BLOCKS, LARGE_BLOCK = 64, 32, 1024
MATRIX_COLUMNS = 4096

SETS = "class_hash binary, n_shingles int, subsets array<long>, firsts array<long>"


def overlap_needed(n: int, m: int) -> int:
    """Shingles that sets of sizes ``n`` and ``m`` must share to link."""
    return -(-SHARE * (n + m) // (SHARE + WHOLE))


def partner_sizes(n: int) -> range:
    return range(-(-SHARE * n // WHOLE), n * WHOLE // SHARE + 1)


def subset_count(n: int) -> int:
    return sum(comb(n, min(n, overlap_needed(n, m))) for m in partner_sizes(n))


def prefix_length(n: int) -> int:
    """How many of the first shingles of a set of size ``n`` a partner can't miss all of."""
    return n - -(-SHARE * n // WHOLE) + 1


# The largest set whose subsets cost no more than its list entries.
SMALL = max(n for n in range(1, 40) if subset_count(n) <= LIST_COST * prefix_length(n))


def _subset_keys(found: np.ndarray) -> list[int]:
    """Keys of all subsets with which a small set can prove a link to another small set.

    The lowest bit tells the two sizes of a pair apart: 0 for the smaller (or equal) one.
    """
    n = len(found)
    keys = []
    for m in partner_sizes(n):
        if m <= SMALL:
            need = overlap_needed(n, m)
            low, high = min(n, m), max(n, m)
            for subset in combinations(found.tolist(), need):
                keys.append((hash((low, high, subset)) & ~1) | (n > m))
    return keys


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all ``texts`` (column text) fall into each slot."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch["text"]):
                total += np.bincount(_slots(np.concatenate([*shingle_rows(*word_hashes(part))])), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "times": total[used]})

    counts = texts.select("text").mapInPandas(count, "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    table = counts.toPandas()
    total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    total[table["slot"].to_numpy(np.int64)] = table["times"]
    return total


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the size, class and join keys of each document's shingle set."""
    shared = docs.sparkSession.sparkContext.broadcast(slot_counts(docs))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = shared.value
        for batch in batches:
            rows = []
            for part in slices(batch["text"]):
                for found in shingle_rows(*word_hashes(part)):
                    n = len(found)
                    order = np.zeros(0, dtype=np.int64)
                    if n * WHOLE > SMALL * SHARE:  # may have a partner that isn't small
                        order = np.lexsort((found, common[_slots(found)]))[: prefix_length(n)]
                    found = found.view(np.int64)
                    rows.append((hashlib.blake2b(found.tobytes(), digest_size=16).digest(), n,
                                 _subset_keys(found) if 0 < n <= SMALL else [], found[order]))
            out = pd.DataFrame(rows, columns=["class_hash", "n_shingles", "subsets", "firsts"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    return docs.select("doc_id", "text").mapInPandas(sets, f"doc_id long, {SETS}")


def _sizes_fit(n: Column, m: Column) -> Column:
    return F.least(n, m) * WHOLE >= F.greatest(n, m) * SHARE


def _enough(shared: Column | np.ndarray, total: Column | np.ndarray) -> Column | np.ndarray:
    """Whether sets of ``total`` shingles together link when they share ``shared``."""
    return shared * (SHARE + WHOLE) >= total * SHARE


def _prefix_length(n: Column) -> Column:
    return n - F.ceil(n * SHARE / WHOLE) + 1


def _subset_links(sets: DataFrame) -> DataFrame:
    """Links that a shared subset proves: each holder with the least one of the other size."""
    rows = sets.select("a", F.explode("subsets").alias("key"))
    rows = rows.select("a", F.shiftright("key", 1).alias("key"), F.col("key").bitwiseAND(1).alias("side"))
    least = rows.groupBy("key").agg(F.min(F.when(F.col("side") == 0, F.col("a"))).alias("low"),
                                    F.min(F.when(F.col("side") == 1, F.col("a"))).alias("high"),
                                    F.count("*").alias("n")).where("n > 1 and low is not null")
    other = F.when((F.col("side") == 0) & F.col("high").isNotNull(), F.col("high")).otherwise(F.col("low"))
    # Holders of a key for two different sizes link across; for equal sizes there is no side 1.
    return rows.join(least, "key").select("a", other.alias("b"), "key", "side").where("a != b").select("a", "b")


def _lists(sets: DataFrame) -> DataFrame:
    """Entries (key, a, n, at, lead) of the inverted lists with more than one set; ``lead`` is the least one."""
    rows = sets.select("a", F.col("n_shingles").alias("n"), F.posexplode("firsts").alias("at", "key"))
    same = Window.partitionBy("key")
    rows = rows.withColumns({"length": F.count("*").over(same), "lead": F.min("a").over(same)})
    return materialize(rows.where("length > 1").drop("length"))


def _full_sets(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, shingles) of the documents ``a`` of ``wanted``, from their texts."""

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.view(np.int64) for part in slices(batch["text"]) for s in shingle_rows(*word_hashes(part))]
            yield pd.DataFrame({"a": batch["a"].to_numpy(), "shingles": found})

    texts = docs.select(F.col("doc_id").alias("a"), "text").join(broadcast_if_small(wanted.distinct()), "a", "left_semi")
    return materialize(texts.mapInPandas(full, "a long, shingles array<long>"))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` p (a, b) with the row x of ``sets`` for a and the row y for b.

    Both sides read the same columns by the same key, so Spark shuffles stored sets once.
    """
    pairs = pairs.alias("p").join(sets.alias("x"), F.col("p.a") == F.col("x.a"))
    return pairs.join(sets.alias("y"), F.col("p.b") == F.col("y.a"))


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose first shingles leave room for a link.

    Beyond the first shingles of the set whose first ones end earlier, at most its rest is shared.
    """
    wanted = broadcast_if_small(pairs.select("a").union(pairs.select("b")).distinct())
    firsts = materialize(sets.select("a", F.col("n_shingles").alias("n"), "firsts").join(wanted, "a", "left_semi"))
    shared = F.size(F.array_intersect("x.firsts", "y.firsts"))
    rest = F.greatest(F.col("x.n") - F.size("x.firsts"), F.col("y.n") - F.size("y.firsts"))
    return materialize(_with_sets(pairs, firsts).where(_enough(shared + rest, F.col("x.n") + F.col("y.n"))).select("p.a", "p.b"))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of documents whose shingle sets are similar enough, counted exactly."""
    sets = _full_sets(pairs.select("a").union(pairs.select("b")), docs)
    shared = F.size(F.array_intersect("x.shingles", "y.shingles"))
    both = F.size("x.shingles") + F.size("y.shingles")
    return _with_sets(pairs, sets).where(_enough(shared, both)).select("p.a", "p.b")


def _leads(lists: DataFrame) -> DataFrame:
    """For each set (a), the one set (b) that leads most of its lists, if they may link."""
    shared = lists.where("a != lead").groupBy("a", "lead").agg(F.count("*").alias("shared"), F.first("n").alias("n"))
    best = shared.groupBy("a").agg(F.max_by(F.struct(F.col("lead").alias("b"), "shared", "n"), F.struct("shared", -F.col("lead"))).alias("c"))
    best = best.select("a", "c.*").where(_enough(F.col("shared") + F.col("n") - _prefix_length(F.col("n")), F.col("n") * 2))
    return materialize(best.select("a", "b"))


def _open_pairs(lists: DataFrame, links: DataFrame) -> DataFrame:
    """All pairs (a, b) of list entries that may link and that ``links`` doesn't connect."""
    parts = components(links).withColumnRenamed("node", "a")
    entries = lists.join(parts, "a", "left").withColumn("part", F.coalesce("component", "a")).drop("component", "lead")
    mixed = entries.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    entries = materialize(entries.join(mixed.select("key"), "key", "left_semi"))
    x, y = entries.alias("x"), entries.alias("y")
    # Sets that share enough have a common entry before either of them runs out of shingles to miss.
    need = F.ceil((F.col("x.n") + F.col("y.n")) * SHARE / (SHARE + WHOLE))
    after = F.least(F.col("x.n") - F.col("x.at"), F.col("y.n") - F.col("y.at"))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.a") < F.col("y.a")) & (F.col("x.part") != F.col("y.part"))
                   & _sizes_fit(F.col("x.n"), F.col("y.n")) & (F.greatest("x.n", "y.n") > SMALL)
                   & (F.col("x.n") - F.col("x.at") >= need) & (F.col("y.n") - F.col("y.at") >= need)
                   & (after + F.least("x.at", "y.at") >= need))
    return materialize(pairs.select(F.col("x.a").alias("a"), F.col("y.a").alias("b")).distinct())


def _shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``."""
    sets = [*left, *right]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = times > 1
    number = np.cumsum(several) - 1
    row, column = row[several[column]], number[column[several[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), dtype=np.int64)
    for start in range(0, int(several.sum()), MATRIX_COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + MATRIX_COLUMNS]))
        has = np.zeros((len(sets), MATRIX_COLUMNS), dtype=np.float32)
        has[row[part], column[part] - start] = 1
        total += (has[: len(left)] @ has[len(left):].T).astype(np.int64)
    return total


def _block_links(members: pd.DataFrame) -> pd.DataFrame:
    """(a, linked) for two blocks, told apart by ``second``, or for one block and itself."""
    members = members.drop_duplicates("a")
    left, right = members[~members["second"]], members[members["second"]]
    alone = right.empty
    if alone:
        right = left
    sizes = [side["shingles"].map(len).to_numpy() for side in (left, right)]
    links = _enough(_shared_counts([*left["shingles"]], [*right["shingles"]]), sizes[0][:, None] + sizes[1])
    if alone:
        np.fill_diagonal(links, False)
    found = [pd.DataFrame({"a": left["a"], "linked": links @ right["copies"].to_numpy()})]
    if not alone:
        found.append(pd.DataFrame({"a": right["a"], "linked": left["copies"].to_numpy() @ links}))
    return pd.concat(found)


def _link_counts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(a, linked): the documents outside its own class that each of ``nodes`` (a, component, copies) links with."""
    sizes = nodes.groupBy("component").agg(F.count("*").alias("n"), F.sum("copies").alias("all"))
    nodes = materialize(nodes.join(broadcast_if_small(sizes), "component"))
    # Two classes are a component only by their link.
    pairs = nodes.where("n = 2").select("a", (F.col("all") - F.col("copies")).alias("linked"))
    blocks = F.least(F.ceil(F.col("n") / BLOCK), F.greatest(F.lit(BLOCKS), F.ceil(F.col("n") / LARGE_BLOCK))).cast("int")
    large = nodes.where("n > 2").select("a", "component", "copies", blocks.alias("blocks"))

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [s.view(np.int64) for part in slices(batch["text"]) for s in shingle_rows(*word_hashes(part))]
            yield batch.drop(columns="text").assign(shingles=found)

    texts = docs.select(F.col("doc_id").alias("a"), "text").join(broadcast_if_small(large), "a")
    sets = texts.select("a", "component", "copies", "blocks", "text").mapInPandas(
        full, "a long, component long, copies long, blocks int, shingles array<long>")
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    sent = sets.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    sent = sent.select("a", "component", "copies", "shingles", F.least("own", "other").alias("low"),
                       F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).alias("second"))
    counted = sent.groupBy("component", "low", "high").applyInPandas(_block_links, "a long, linked long")
    return pairs.unionAll(counted.groupBy("a").agg(F.sum("linked").alias("linked")))


def near_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, a, copies, component_id) of every row of ``docs`` (doc_id, text).

    ``a`` is the least document with the same shingles, and ``copies`` the number of all of them.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "shingle-sets")
    shingle_sets(docs).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = rows.where("n_shingles > 0").groupBy("class_hash").agg(F.min("doc_id").alias("a"), F.count("*").alias("copies"))
    members = materialize(rows.select("doc_id", "n_shingles", "class_hash").join(classes, "class_hash", "left")
                          .select("doc_id", "n_shingles", F.coalesce("a", "doc_id").alias("a"), "copies"))
    copies = members.where("a != doc_id").select(F.col("doc_id").alias("a")).distinct()
    sets = rows.withColumnRenamed("doc_id", "a").join(broadcast_if_small(copies), "a", "left_anti")
    lists = _lists(sets.where(F.size("firsts") > 0))
    links = materialize(_linked(_leads(lists), docs).unionAll(_subset_links(sets)))
    pairs = _likely(_open_pairs(lists, links), sets)
    parts = components(links.unionAll(_linked(pairs, docs)))
    least = parts.select(F.col("node").alias("a"), "component")
    return members.join(least, "a", "left").select(
        "doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), "a", "copies", F.coalesce("component", "a").alias("component_id"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``docs`` (doc_id, text).

    ``n_links`` is the number of other documents that the document itself links with.
    """
    groups = materialize(near_groups(docs))
    nodes = groups.where("doc_id = a and copies > 0").select("a", F.col("component_id").alias("component"), "copies").distinct()
    return groups.join(_link_counts(nodes, docs), "a", "left").select(
        "doc_id", "n_shingles", "component_id",
        (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("linked", F.lit(0))).alias("n_links"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles, the least document of its component, and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
