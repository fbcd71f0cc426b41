"""Merkle manifests, sequence packing, piece ids and centroid clusters against plain Python, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geogrid.llm import centroid_clusters, manifest, packing, piece_ids
from geogrid.llm.words import tokenizer_file

SHREDS = ["a", "b", "S", "'", "s", "re", "'ll", "'RE", "1", "٣", "½", "!", "<|endoftext|>", "<|", "İ", "Σ", "é", "é", " ", "  ", "\n",
          "\x1c", "\x85", "　", "漢", "。", "\U0001F600", "́", "\x00", "ŉ", "ﬁ", "한", "_"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("word_bpe_49k.json")


def test_piece_ids_equal_the_library(vocabulary):
    rng = random.Random(5)
    texts = [None, "", "one two " * 200_000] + ["".join(rng.choices(SHREDS, k=rng.randint(0, 30))) for _ in range(3000)]
    with open(vocabulary, encoding="utf-8") as f:
        encoder = piece_ids.PieceEncoder(f.read())
    library = Tokenizer.from_file(vocabulary)
    want = library.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    assert all(got.tolist() == e.ids for got, e in zip(encoder.encode(texts), want, strict=True))


def test_pieces_of_one_hash_keep_their_own_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(piece_ids, "MIX", np.uint64(0))  # every piece gets the same hash
    with open(vocabulary, encoding="utf-8") as f:
        encoder = piece_ids.PieceEncoder(f.read())
    library = Tokenizer.from_file(vocabulary)
    text = "some words, of which none may take the ids of another one"
    assert next(encoder.encode([text])).tolist() == library.encode(text, add_special_tokens=False).ids


def root_and_proofs(leaves):
    """Root of a tree over hexadecimal digests, and per leaf the digests beside its way up."""
    found, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, at in enumerate(places):
            found[i] += nodes[at ^ 1: (at ^ 1) + 1]
        places = [at // 2 for at in places]
        nodes = [hashlib.sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
    return nodes[0], found


@pytest.mark.parametrize("n", [*range(1, 18), 31, 33, 100])
def test_logs_hold_every_proof(n):
    leaves = [hashlib.sha256(bytes([i])).digest() for i in range(n)]
    levels = manifest.height(n)
    log = b"".join(manifest.log_nodes(leaves, levels))
    root, beside = root_and_proofs([leaf.hex() for leaf in leaves])
    for i, leaf in enumerate(leaves):
        path = manifest.siblings(log, i, n, levels)
        assert path.hex() == "".join(beside[i])
        assert manifest.climb(leaf, i, n, path) == (bytes.fromhex(root), b"")


def test_manifest_of_several_trees(spark):
    sizes = {"": 5000, "=a": 1, "=b": 4096, "=é": 3}  # one tree needs builders on two levels
    rows = spark.createDataFrame([(t, n) for t, n in sizes.items()], "tree string, n int").select(
        "tree", F.explode(F.sequence(F.lit(1), "n")).alias("key"))
    rows = rows.withColumn("digest", manifest.row_digest(F.col("tree"), F.col("key"))).withColumn("number_of_pages", F.lit(None).cast("int"))
    digest = lambda t, k: hashlib.sha256(f"{len(t.encode())}:{t}{len(str(k))}:{k}".encode()).hexdigest()
    trees = {t: root_and_proofs([digest(t, k) for k in range(1, n + 1)]) for t, n in sizes.items()}
    root, above = root_and_proofs([trees[t][0] for t in sizes])
    whole = manifest.manifest(rows, ["key"])
    assert whole.root.hex() == root
    found = whole.proofs().withColumn("folded", manifest.climbed("digest")).collect()
    assert len(found) == sum(sizes.values())
    for r in found:
        assert r["path"].hex() == "".join(trees[r["tree"]][1][r["key"] - 1] + above[[*sizes].index(r["tree"])])
        assert bytes(r["folded"]) == whole.root
    assert manifest.manifest(rows.limit(0), ["key"]).root is None
    assert manifest.manifest(rows.limit(0), ["key"]).proofs().count() == 0


def test_a_null_value_differs_from_its_sign(spark):
    rows = spark.createDataFrame([(None, 1), ("-", 1), ("", None)], "a string, b int").select(manifest.written(F.col("a")).alias("a"))
    assert [r["a"] for r in rows.collect()] == ["-", "1:-", "0:"]


def test_packing_is_gapless_and_close_to_the_least_number(spark, vocabulary):
    rng = random.Random(2)
    texts = [None, "", "word " * 1000] + ["word " * rng.randint(1, 90) for _ in range(300)]
    docs = spark.createDataFrame([(None if i == 5 else i // 2 * 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sequence_id string")
    pieces = packing.cut(docs, vocabulary, capacity=128).cache()
    packed = packing.pack(pieces, capacity=128).cache()
    by_sequence = {}
    for r in packed.collect():
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], bytes(r["ids"])))
    joined = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    for sequence, parts in by_sequence.items():
        parts.sort()
        assert [p[0] for p in parts] == [sum(p[1] for p in parts[:k]) for k in range(len(parts))]
        assert joined[sequence] == b"".join(p[2] for p in parts) and len(joined[sequence]) <= 256
    total = sum(1 + len((t or "").split()) for t in texts)
    assert sum(map(len, joined.values())) == 2 * total
    assert len(joined) <= -(-total // 128) + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_document_packing_covers_every_id(spark, vocabulary, scratch):
    texts = [None, "", "a b c", "long words go on " * 2500]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    library = Tokenizer.from_file(vocabulary)
    want = set()
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], dtype="<u4")
        want |= {(i, k // 4096, k, len(ids[k:k + 4096]), zlib.crc32(ids[k:k + 4096])) for k in range(0, len(ids), 4096)}
    assert {tuple(r)[:5] for r in packing.document_packing(spark, scratch).collect()} == want


def test_clusters_match_plain_rounds(spark, scratch):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=4).round(2).tolist(), "x") for i in range(200)] + [(300, vectors0 := [0.5] * 4, "x"), (301, vectors0, None)]
    odd = [(400, None, "x"), (401, [1.0] * 3, "x"), (402, [1.0, None, 1.0, 1.0], "x"), (403, [float("nan")] * 4, "x"), (None, vectors0, "x")]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>, cluster string")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    ids = np.array([i for i, *_ in vectors])
    points = np.floor(256 * np.array([v for _, v, _ in vectors], dtype=np.float32).astype(float)).astype(int)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = points[order[:7]].copy()
    for step in range(4):
        distance = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < 3:
            for c in set(nearest.tolist()):
                centroids[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    least = distance.min(axis=1)
    want = {(int(i), int(c), int(d), int(least[nearest == c].sum()), int(least.sum()),
             hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for i, c, d in zip(ids, nearest, least)}
    assert {tuple(r) for r in centroid_clusters.embedding_clusters(spark, scratch, k=7, rounds=3, width=4).collect()} == want
    assert centroid_clusters.embedding_clusters(spark, scratch, width=5).count() == 0
