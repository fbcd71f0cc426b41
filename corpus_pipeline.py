"""From raw documents to token ids for training: filter, de-duplicate, mix and encode.

Each stage is a function of ``(spark, docs, tables_dir)`` and works on everything that the stage
before it kept. ``run`` writes each stage's result below the shared checkpoint folder and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm import bpe, mixing, near_duplicates, toxicity
from geogrid.llm.words import tokenizer_file
from geogrid.operators.sizing import broadcast_if_small
from geogrid.tables import fresh_path, materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labelled ones, doesn't reject."""
    labels = read_table(spark, tables_dir, "labels").where(~toxicity.in_test_fold(F.col("doc_id")))
    scored = toxicity.with_toxicity(docs, toxicity.learn_grammar(docs, labels), score="_score")
    return scored.where(F.col("_score") < toxicity.THRESHOLD).drop("_score")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id`` and all rows without one, each with a ``_key`` of its own.

    The key is the ``doc_id``, or a number above all ids where that is null. Of rows that repeat an
    id, the one of the longest text stays.
    """
    named = docs.where("doc_id is not null")
    times = named.groupBy("doc_id").agg(F.count("*").alias("n"))
    repeated = broadcast_if_small(materialize(times.where("n > 1").select("doc_id")))
    row = F.max_by(F.struct(*docs.columns), F.struct(F.length("text"), "text"))  # null comes before any length
    firsts = named.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(row.alias("row")).select("row.*")
    top = named.agg(F.max("doc_id")).first()[0] or 0
    unnamed = docs.where("doc_id is null").withColumn("_key", F.lit(top + 1) + F.monotonically_increasing_id())
    # Numbers given to rows must not change when the rows are read again.
    few = materialize(firsts.withColumn("_key", F.col("doc_id")).unionByName(unnamed))
    return named.join(repeated, "doc_id", "left_anti").withColumn("_key", F.col("doc_id")).unionByName(few)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the least id, or any if none has one."""
    keyed = with_row_keys(docs)
    groups = near_duplicates.near_groups(keyed.select(F.col("_key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, laid out in shuffled shards."""
    return mixing.shuffled(mixing.mix(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its exact text."""
    coded = bpe.with_round_trip(docs.select("doc_id", "lang", "source", "text"), tokenizer_file("byte_bpe_50k.json"))
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    path = fresh_path(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
