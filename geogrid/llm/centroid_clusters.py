"""Clusters of integer vectors around moving centroids, by lookup tables of squared differences.

Vectors are packed once into blocks that hold, for each dimension, the values that occur in the block
and which of them each vector has. In every round a task tabulates the squared difference of each such
value to each centroid; a distance is then the sum of one table entry per dimension. Tasks
return sums per cluster and dimension only, so what reaches Spark's driver depends on the number of
centroids and not on that of vectors. All arithmetic is on integers, so reruns agree exactly.

Defined results: vectors without an id, of another width, or holding null or non-finite components
take no part; components beyond ``LIMIT`` count as ``LIMIT``, so squared distances fit 64 bits;
repeated vectors count each; with fewer vectors than centroids, each is one; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.vectors import is_finite
from geogrid.tables import materialize, read_table

SCALE = 256
LIMIT = 1 << 27
BLOCK_ROWS = 8192
BLOCK = "ids binary, values binary, n_values binary, codes binary"


def whole_numbers(vectors: DataFrame, width: int, vector_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(id, vector) with each component x as floor(256 * x), of the vectors that take part."""
    component = lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LIMIT)), F.lit(LIMIT)).cast("int")
    usable = F.col(vector_id).isNotNull() & (F.size(vector) == width) & is_finite(F.col(vector))
    return vectors.where(usable).select(F.col(vector_id).cast("long").alias("id"), F.transform(vector, component).alias("vector"))


def coded(vectors: DataFrame) -> DataFrame:
    """Blocks of ``vectors``: ids, the values that occur per dimension, and each vector's places in them."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.iloc[start : start + BLOCK_ROWS]
                found = [np.unique(column, return_inverse=True) for column in np.stack(part["vector"]).T]
                yield pd.DataFrame({
                    "ids": [part["id"].to_numpy(np.int64).tobytes()],
                    "values": [np.concatenate([values for values, _ in found]).astype(np.int64).tobytes()],
                    "n_values": [np.array([len(values) for values, _ in found], dtype=np.int64).tobytes()],
                    "codes": [np.stack([codes for _, codes in found]).astype(np.uint16).tobytes()]})

    return materialize(vectors.mapInPandas(pack, BLOCK))


def _columns(block) -> list[tuple[np.ndarray, np.ndarray]]:
    """Values and codes of each dimension of a block."""
    n_values = np.frombuffer(block.n_values, dtype=np.int64)
    values = np.split(np.frombuffer(block.values, dtype=np.int64), np.cumsum(n_values)[:-1])
    return [*zip(values, np.frombuffer(block.codes, dtype=np.uint16).reshape(len(n_values), -1))]


def _nearest(columns: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    distance = np.zeros((len(columns[0][1]), len(centroids)), dtype=np.int64)
    for (values, codes), place in zip(columns, centroids.T):
        distance += ((values[:, None] - place) ** 2)[codes]
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(cluster)), cluster]


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; those without vectors stay."""
    k, width = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            for block in batch.itertuples():
                columns = _columns(block)
                cluster, _ = _nearest(columns, centroids)
                count += np.bincount(cluster, minlength=k)
                for d, (values, codes) in enumerate(columns):  # sums of a block are exact in doubles
                    total[:, d] += np.bincount(cluster, weights=values[codes], minlength=k).astype(np.int64)
        cluster, dimension = np.divmod(np.arange(k * width), width)
        yield pd.DataFrame({"cluster": cluster, "dimension": dimension, "total": total.ravel(), "count": count[cluster]})

    sums = blocks.mapInPandas(add_up, "cluster int, dimension int, total long, count long").groupBy("cluster", "dimension").agg(
        F.sum("total").alias("total"), F.sum("count").alias("count"))
    out = centroids.copy()
    for row in sums.where("count > 0").collect():  # one per centroid and dimension
        out[row["cluster"], row["dimension"]] = row["total"] // row["count"]
    return out


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of ``vectors`` (id, vector of ints) after ``rounds`` moves of the centroids, and these."""
    blocks = coded(vectors)
    centroids = first
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                nearest, distance = _nearest(_columns(block), centroids)
                yield pd.DataFrame({"id": np.frombuffer(block.ids, dtype=np.int64), "cluster": nearest, "distance": distance})

    return blocks.mapInPandas(assign, "id long, cluster int, distance long"), centroids


def drawn(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` of the vectors (all, if fewer) as first centroids, in the order of a hash of seed and id."""
    order: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.orderBy(order, "vector").limit(k).collect()], dtype=np.int64)


def embedding_clusters(spark: SparkSession, tables_dir: str, k: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """Cluster and squared distance of every embedding, with the inertia and a digest of its centroid."""
    vectors = whole_numbers(read_table(spark, tables_dir, "embeddings"), width)
    first = drawn(vectors, k, seed)
    result = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(first):
        return spark.createDataFrame([], result)
    found, centroids = cluster(vectors, first, rounds)
    found = materialize(found)
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, total, sum(inertia.values()), ",".join(map(str, centroids[c].tolist()))) for c, total in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
