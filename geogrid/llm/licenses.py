"""Licence scans: an exact set-similarity join of text blocks with licence templates.

Two things are found in every text. *Phrases* are places where given words stand consecutively.
*Templates* are statements of licences, found by the share of their words that a block
of text contains; words that name the licence must be among them. Words are ordered by how many
documents of the corpus have them, rarest first. A block can reach the containment threshold of a template only if it has one of the template's
first words in that order, so only those words are joined; blocks with too few words, or whose
match comes too late in the order, are dropped before the exact count.

Blocks follow the templates' lengths. A template's span is the power of two that holds its words; its
blocks are stretches of two spans, one span apart, so every passage of a span lies whole in one of them,
whatever its line breaks. Everything is built from Spark's own functions.

Defined results: null and empty texts have no words and no labels; rows that repeat a ``doc_id`` get the
labels of all of them; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.license_texts import STATEMENTS
from geogrid.tables import read_table

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of lower-case text; other characters are word characters
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
CONTAINED = 0.8
LEAST_SPAN = 8  # words


def word_text(text: Column) -> Column:
    """The words of ``text`` in lower case, one space between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NO_WORD, " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id`` with word count, and number, first and last start and labels of phrases."""
    padded = docs.select("doc_id", F.concat(F.lit(" "), word_text(F.col(text)), F.lit(" ")).alias("t"))
    marks = {label: f" {phrase} " for phrase, label in PHRASES.items()}
    counts = [F.regexp_count("t", F.lit(f" {phrase}(?= )")) for phrase in PHRASES]
    any_phrase = padded.withColumns({
        "n_words": F.when(F.length("t") > 2, _spaces(F.col("t")) - 1).otherwise(0).cast("long"),
        "has": F.array_compact(F.array(*[F.when(F.contains("t", F.lit(m)), F.lit(label)) for label, m in marks.items()]))})

    def first(mark: str) -> Column:
        at = F.expr(f"instr(t, '{mark}')")
        return F.when(at > 0, _spaces(F.substring(F.col("t"), F.lit(1), at - 1)))

    def last(mark: str) -> Column:
        at = F.expr(f"instr(reverse(t), '{mark[::-1]}')")
        return F.when(at > 0, _spaces(F.substring(F.col("t"), F.lit(1), F.length("t") - at - len(mark) + 1)))

    found = F.size("has") > 0
    return any_phrase.select(
        "doc_id", "n_words", F.when(found, sum(counts[1:], counts[0])).otherwise(0).cast("long").alias("n_base"),
        F.when(found, F.least(*[first(m) for m in marks.values()])).cast("long").alias("first_word"),
        F.when(found, F.greatest(*[last(m) for m in marks.values()])).cast("long").alias("last_word"),
        F.array_sort("has").alias("base_labels"))


def _words(text: str) -> list[str]:
    return re.sub(NO_WORD, " ", text.lower()).split()


def _span(words: list[str]) -> int:
    return max(LEAST_SPAN, 1 << (len(words) - 1).bit_length())


def template_matches(docs: DataFrame, text: str = "text", contained: float = CONTAINED,
                     templates: Iterable[tuple[str, str, str]] = STATEMENTS) -> DataFrame:
    """(doc_id, template_labels, contained) of documents with a block that contains enough of a template.

    ``templates`` has a label, the words that name the licence, and the statement; the rows of a small table will do.
    """
    spark = docs.sparkSession
    known = [(label, _words(names), _words(statement)) for label, names, statement in templates]
    known = [t for t in known if t[2]]
    vocabulary = sorted({w for t in known for w in t[2]})
    texts = docs.select("doc_id", F.split(word_text(F.col(text)), " ").alias("words"))
    present = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)).cast("array<string>"))).alias("word"))
    counted = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}  # one row per template word
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (counted.get(w, 0), w)))}
    rows, spans = [], {}
    for label, names, statement in known:
        ranked, span = sorted(set(statement), key=order.get), _span(statement)
        need = ceil(contained * len(ranked))
        rows += [(span, label, ranked, need, at, word, names) for at, word in enumerate(ranked[: len(ranked) - need + 1])]
        held, least = spans.get(span, (set(), need))
        spans[span] = held | set(ranked), min(least, need)
    first_words = spark.createDataFrame(
        rows, "span int, label string, template array<string>, need int, template_at int, word string, names array<string>")

    # Texts with a word that a match can't miss, cut into blocks that keep the templates' words in their order.
    wanted = F.array(*map(F.lit, sorted({r[5] for r in rows}))).cast("array<string>")
    cut = []
    for span, (held, least) in sorted(spans.items()):
        ranked = F.array(*map(F.lit, sorted(held, key=order.get)))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - span), F.lit(span))
        blocks = F.transform(starts, lambda start: F.array_intersect(ranked, F.slice("words", start, 2 * span)))
        blocks = F.filter(blocks, lambda b: F.size(b) >= least)
        cut.append(F.transform(blocks, lambda b: F.struct(F.lit(span).alias("span"), b.alias("block"))))
    every = F.concat(*cut) if cut else F.array().cast("array<struct<span:int,block:array<string>>>")
    blocks = texts.where(F.arrays_overlap("words", wanted)).select("doc_id", F.inline(every))
    hits = blocks.select("doc_id", "span", "block", F.posexplode("block").alias("at", "word")).join(F.broadcast(first_words), ["span", "word"])
    late = F.least(F.size("block") - F.col("at"), F.size("template") - F.col("template_at")) + F.least("at", "template_at")
    hits = hits.where((F.size("block") >= F.col("need")) & (late >= F.col("need")))
    hits = hits.withColumn("shared", F.size(F.array_intersect("block", "template")))
    named = F.size(F.array_except("names", "block")) == 0
    return hits.where((F.col("shared") >= F.col("need")) & named).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("label")).alias("template_labels"), F.max(F.col("shared") / F.size("template")).alias("contained"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    joined = phrase_places(docs).join(template_matches(docs), "doc_id", "left")
    labels = F.array_union("base_labels", F.coalesce("template_labels", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(F.coalesce("contained", F.lit(0.0)), F.when(F.col("n_base") > 0, 1.0).otherwise(0.0)).alias("score"))
