"""Toxicity scores from a weighted finite-state pattern grammar.

Each word of a text becomes one symbol: insult, threat, target, negation, reported speech, clause
end or anything else. Small transducers over these symbols recognise a target near an insult, a
negated one, one that is only reported; their composition is one pattern that runs over the
symbol string, and every matched clause adds the product of its parts' weights. An insult is a clause
by itself, as in texts that only scatter them; isolated words of the other classes score nothing.
A text weighs as much as its worst stretch of ``STRETCH`` words, so length alone adds nothing.

The English word lists are built in. Insults of other languages, and new ones, are learned as
word beginnings from labelled documents by sequential covering: the beginning that explains most
toxic documents not yet explained is taken first, until none explains enough. Hardly any clean document may
hold it, or it must be far rarer among the words of clean documents than of toxic ones. One of the second
kind is only suspect: a long text needs several in one stretch to be toxic, a short one a single one. A logistic curve fitted on the same sample turns clause sums into scores from 0 to 1.
Both fits use at most ``SAMPLE_ROWS`` documents of each label, whatever the corpus holds.

Defined results: null and empty texts score as a text without any clause; labels that are null
or belong to no document are not learned from; repeated rows are scored each.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geogrid.llm.words import Memory, slices
from geogrid.tables import materialize, read_table

INSULTS = """idiot idiots moron morons loser losers scum clown clowns trash garbage pathetic worthless stupid
disgusting imbecile filthy vermin parasite parasites dumbass retard bastard bitch asshole cretin""".split()
THREATS = "kill murder strangle stab shoot punch slaughter destroy cripple hurt".split()
TARGETS = "you your yours yourself they them their he him she her these those people everyone".split()
NEGATIONS = "not no never isn't aren't wasn't don't doesn't didn't nobody neither without".split()
REPORTS = "said says say wrote writes claimed claims called reported quoted alleged according".split()

# Parts of a clause over word symbols, and what each multiplies the clause's weight by.
REPORTED = rb"(?P<reported>r[wy]{0,5}?)?"
NEGATED = rb"(?P<negated>nw{0,2}?)?"
AIMED = rb"(?P<aimed>yw{0,3}?)?"
INSULT = rb"(?P<insult>i+|s+)(?P<after>w{0,2}?y)?"
THREAT = rb"(?P<threat>tw{0,2}?y)"
CLAUSE = re.compile(REPORTED + AIMED + NEGATED + b"(?:" + INSULT + b"|" + THREAT + b")")
WEIGHTS = {"reported": 0.5, "negated": 0.4, "aimed": 1.5, "after": 1.3, "threat": 1.5}

STRETCH = 200  # words
# What a suspect word weighs in a long and in a short text; from this number of words on, the weight falls.
SUSPECT = 0.5, 1.0
SUSPECT_WORDS = 100

SAMPLE_ROWS = 3000
HOLD = 0.1  # how firmly the score curve is held near START
LEAST_SUPPORT = 0.004  # of the sampled toxic documents, and three documents at least
SUSPECT_RATIO = 20  # of the shares in toxic and clean words
BEGINNINGS = (4, 5, 6, 7)
MAX_CANDIDATES = 5000
START = (-2.5, 4.0)  # intercept and slope of the score curve where labels say nothing
THRESHOLD = 0.7

_token = re.compile(r"[^\W_]+(?:'[^\W_]+)?|[.!?;:]")


@dataclass
class Grammar:
    """The word classes and the score curve."""

    beginnings: tuple[str, ...] = ()
    suspects: tuple[str, ...] = ()
    curve: tuple[float, float] = START
    classes: dict[str, bytes] = field(init=False)

    def __post_init__(self):
        self.classes = {w: s for s, words in ((b"r", REPORTS), (b"n", NEGATIONS), (b"y", TARGETS), (b"t", THREATS),
                                              (b"i", INSULTS)) for w in words}

    def symbols(self, stretch: str) -> bytes:
        """Symbols of a stretch between white space: usually a word and the sign behind it."""
        return b"".join(
            b"." if w in ".!?;:" else self.classes.get(w) or (
                b"i" if w.startswith(self.beginnings) else b"s" if w.startswith(self.suspects) else b"w")
            for w in _token.findall(stretch.lower()))

    @staticmethod
    def weight(symbols: bytes) -> float:
        """The largest sum of clause weights in any stretch of the text."""
        most = total = 0.0
        held: deque[tuple[int, float]] = deque()
        if b"i" in symbols or b"s" in symbols or b"t" in symbols:
            suspect = min(max(SUSPECT[0], SUSPECT_WORDS / len(symbols)), SUSPECT[1])
            for clause in CLAUSE.finditer(symbols):
                insult = clause["insult"] or b"i"
                weight = len(insult) * (suspect if insult[:1] == b"s" else 1.0)
                for part, factor in WEIGHTS.items():
                    if clause[part]:
                        weight *= factor
                held.append((clause.start(), weight))
                total += weight
                while held[0][0] <= clause.start() - STRETCH:
                    total -= held.popleft()[1]
                most = max(most, total)
        return most

    def score(self, weight: np.ndarray) -> np.ndarray:
        a, b = self.curve
        return 1 / (1 + np.exp(-np.clip(a + b * np.log1p(weight), -30, 30)))


def clause_weight(text: Column, grammar: Grammar) -> Column:
    """The weight of the toxic clauses in the worst stretch of ``text``."""

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memory = Memory(lambda words: map(grammar.symbols, words))
        for texts in batches:
            for part in slices(texts):
                words = [t.split() for t in part]
                of = memory.learn(set().union(*words))
                yield pd.Series([grammar.weight(b"".join(map(of, w))) for w in words], dtype="float64")

    return weigh(text)


def _beginnings(text: str | None) -> Counter:
    """How often each beginning occurs, and the empty one for all words."""
    found = Counter()
    for word, n in Counter(_token.findall((text or "").lower())).items():
        found[""] += n
        for k in BEGINNINGS:
            if len(word) >= k:
                found[word[:k]] += n
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, toxic) of at most ``rows`` documents of each label, chosen by a hash of their ids."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    chosen = None
    for toxic in (True, False):
        some = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = some if chosen is None else chosen.unionAll(some)
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))


def learn_beginnings(sample: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Word beginnings that mark toxic documents, by sequential covering: sure ones and suspect ones."""
    columns = ["toxic", "clean", "toxic_words", "clean_words"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [Counter() for _ in columns]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found = _beginnings(text)
                seen[0 if toxic else 1].update(found.keys())
                seen[2 if toxic else 3].update(found)
        marks = list(seen[0] | seen[1])
        yield pd.DataFrame({"mark": pd.Series(marks, dtype="object")} | {c: [s[m] for m in marks] for c, s in zip(columns, seen)})

    toxic_rows = sample.where("toxic").count()
    least = max(3, round(LEAST_SUPPORT * toxic_rows))
    counts = materialize(sample.mapInPandas(count, "mark string, " + ", ".join(f"{c} long" for c in columns)).groupBy("mark").agg(
        *[F.sum(c).alias(c) for c in columns]))
    words = counts.where("mark = ''").first()
    ratio = SUSPECT_RATIO * words["toxic_words"] / max(words["clean_words"], 1) if words else 0.0
    sure = F.col("clean") * 50 <= F.col("toxic")
    rarer = (F.col("toxic_words") >= F.col("clean_words") * ratio) & (F.col("toxic_words") >= F.col("toxic") * 1.5)
    useful = counts.where((F.col("toxic") >= least) & (F.col("mark") != "") & (sure | rarer)).select("mark", "toxic", sure.alias("sure"))
    rows = useful.orderBy(F.desc("toxic"), "mark").limit(MAX_CANDIDATES).collect()
    candidates, is_sure = [r["mark"] for r in rows], [r["sure"] for r in rows]
    number = {m: i for i, m in enumerate(candidates)}
    insults = set(INSULTS)

    def marks_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # a document that the built-in list explains needs no new word
            open_texts = (t for t in batch["text"] if t and insults.isdisjoint(_token.findall(t.lower())))
            yield pd.DataFrame({"marks": [sorted(number[m] for m in _beginnings(t) if m in number) for t in open_texts]})

    found = sample.where("toxic").select("text").mapInPandas(marks_in, "marks array<int>").collect()
    left = [set(r["marks"]) for r in found]
    taken = []
    while left:
        gain = Counter(m for marks in left for m in marks)
        best = max(gain, key=lambda m: (gain[m], is_sure[m], len(candidates[m]), candidates[m]), default=None)
        if best is None or gain[best] < least:
            break
        taken.append(best)
        left = [marks for marks in left if best not in marks]
    return tuple(candidates[m] for m in taken if is_sure[m]), tuple(candidates[m] for m in taken if not is_sure[m])


def fit_curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve over log(1 + clause weight), held near ``START`` where the sample is thin."""
    x = np.c_[np.ones(len(weights)), np.log1p(weights)]
    start = np.array(START)
    theta = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - toxic) + HOLD * (theta - start)
        bend = (x * (p * (1 - p))[:, None]).T @ x + HOLD * np.eye(2)
        step = np.linalg.solve(bend, slope)
        theta -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(max(theta[1], 0.0))


def learn_grammar(docs: DataFrame, labels: DataFrame) -> Grammar:
    """A grammar fitted to the documents that ``labels`` (doc_id, toxic) covers."""
    sample = labelled_sample(docs, labels)
    grammar = Grammar(*learn_beginnings(sample))
    rows = sample.select(clause_weight(F.col("text"), grammar).alias("weight"), "toxic").toPandas()
    if len(rows):
        grammar.curve = fit_curve(rows["weight"].to_numpy(), rows["toxic"].to_numpy(dtype=float))
    return grammar


def with_toxicity(docs: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 of the whole text."""
    a, b = grammar.curve
    weight = clause_weight(F.col(text), grammar)
    return docs.withColumn(score, 1 / (1 + F.exp(-(F.lit(a) + F.lit(b) * F.log1p(weight)))))


def in_test_fold(doc_id: Column) -> Column:
    """Whether a document is held out of training: a third of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a grammar learned from the labelled documents outside the test fold."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~in_test_fold(F.col("doc_id")))
    return with_toxicity(docs, learn_grammar(docs, labels)).select(
        "doc_id", in_test_fold(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
