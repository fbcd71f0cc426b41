"""Text operators against the tokenizer library, round trips and brute force, on texts made up here."""

from __future__ import annotations

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from geogrid.llm import bpe, chat_format, licenses, mixing, near_duplicates, piece_ids, token_counts, token_files, toxicity, words
from geogrid.llm.words import tokenizer_file

TEXTS = [None, "", " ", "a", "Hello  world's\n\n end ", "aaaaaaa", "ΣΑΣ é é İ", "x\x1cy　z", "<|endoftext|> and <|", "one two " * 3000,
         "same text here", "same text here", "12,345 #2 \U0001F600"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").drop("ids")


def test_token_counts_match_the_library(spark, docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = docs.select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}


def test_bpe_matches_the_library_and_round_trips(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in bpe.with_round_trip(docs, path).collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_token_files_return_every_id_in_place(spark, docs, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids, stored = piece_ids.text_ids(spark, F.col("text"), path, 2), piece_ids.stored_type(path)
    token_files.write_token_files(docs.select("doc_id", ids.alias("ids")), f"{scratch}/files", stored)
    start = 0
    for r in token_files.read_token_files(spark, f"{scratch}/files").orderBy("doc_id").collect():
        want = np.array([*library.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (r["start"], zlib.crc32(r["ids"])) == (start, zlib.crc32(want))
        start += len(want) // 4
    token_files.write_token_files(docs.limit(0).select("doc_id", ids.alias("ids")), f"{scratch}/none", stored)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_toxic_clauses_weigh_by_their_parts():
    weigh = lambda text: toxicity.Grammar.weight(b"".join(map(toxicity.Grammar().symbols, text.split())))
    assert weigh("The weather is fine and you know it.") == 0
    assert weigh("you idiot") > weigh("an idiot") > weigh("he said idiot") > 0
    assert weigh("not an idiot") < weigh("an idiot")
    assert weigh("I will kill you") > 0 and weigh("kill the process") == 0


def test_toxic_weight_does_not_grow_with_the_text():
    weigh = lambda text: toxicity.Grammar.weight(b"".join(map(toxicity.Grammar().symbols, text.split())))
    page = "the collector frees garbage in the background " + "and the program goes on " * 50
    assert weigh(page * 40) == weigh(page) > 0
    assert weigh(page * 40 + "you idiot , you moron") > weigh(page * 40)


def test_grammar_learns_insults_and_survives_missing_labels(spark):
    rows = [(i, f"zorgblat{i % 7} wanders by number {i}" if i % 2 else f"calm words number {i}") for i in range(40)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(99, None)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, grammar).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))
    assert 0 <= scores[99] < 0.5
    assert toxicity.learn_grammar(docs, labels.limit(0)).curve == toxicity.START


def test_grammar_learns_words_that_clean_texts_hold_rarely(spark):
    calm = "quiet words about rivers here and hills there go on again and again "
    rows = [(i, calm * 10 + "grumbold here grumbolder there grumbolt again " if i % 2 else calm * 40 + ("one grumbold " if i % 8 == 0 else ""))
            for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    grammar = toxicity.learn_grammar(docs, labels)
    assert grammar.suspects == ("grumbol",) and not grammar.beginnings
    scores = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, grammar).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) >= toxicity.THRESHOLD > max(scores[i] for i in range(0, 80, 2))


def brute_components(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())
    parent = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sorted(sets), 2):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                parent[a] = parent[b] = min(parent[a], parent[b])
                changed = True
    return {i: (len(sets[i]), parent[i]) for i in sets}


def test_near_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(3)
    texts = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO")]
    for base in range(12):  # near copies of texts of 5 to 60 words, with one to three words changed
        words = [f"w{rng.integers(400)}" for _ in range(int(rng.integers(5, 60)))]
        for _ in range(8):
            copy = list(words)
            for at in rng.integers(0, len(words), int(rng.integers(0, 4))):
                copy[at if rng.random() < 0.3 else -1] = f"x{rng.integers(50)}"
            texts.append((len(texts), " ".join(copy)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == brute_components(texts)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(7, "a text that is here twice"), (7, "a text that is here twice"), (None, "a text without an id"), (None, "another one without"),
            (None, "another one without"), (9, "this one has a copy without an id"), (None, "this one has a copy without an id"), (3, "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == sorted({r for r in rows if r != rows[6]}, key=str)


def test_the_longest_text_of_an_id_stays(spark):
    rows = [(7, None), (7, "a longer text of this id"), (7, "short"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, corpus_pipeline.with_row_keys(docs).select("doc_id", "text").collect())) == [rows[1], rows[3], rows[4]]


def test_encoding_takes_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "s", 9, "x", "y"), (2, None, None, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long, ids string, decoded string")
    coded = corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["n_tokens"] > 0, r["exact"]) for r in coded] == [(True, True), (False, True)]


def test_memory_of_words_is_bounded_by_their_characters(monkeypatch):
    monkeypatch.setattr(words, "MAX_CHARS", 100)
    memory = words.Memory(lambda found: [w.upper() for w in found])
    for i in range(50):
        known = {"often", f"{i}" * 30}
        assert {memory.learn(known)(w) for w in known} == {w.upper() for w in known}
        assert sum(map(len, [*memory.values, *memory.older])) <= 400


def test_every_link_of_a_document_is_counted(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(60)]
    texts = [(0, None), (1, ""), (2, "alone here")]
    for _ in range(90):  # one group of near copies, of which many pairs don't link themselves
        copy = list(base)
        for at in rng.integers(0, 60, int(rng.integers(0, 3))):
            copy[at] = f"x{rng.integers(3)}"
        texts.append((len(texts), " ".join(copy)))
    texts += [(len(texts), "one pair of texts " * 2), (len(texts) + 1, "one pair of texts " * 2)]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for i, t in texts}
    want = {i: sum(i != j and bool(s) and 5 * len(s & o) >= 4 * len(s | o) for j, o in sets.items()) for i, s in sets.items()}
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK", 30)
    assert {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()} == want


def test_mix_meets_its_targets(spark):
    rows = [(i, None if i % 10 == 0 else f"s{i % 3}", "word " * (i % 17)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mixing.mix(docs)
    taken = mixed.groupBy("source").agg(F.sum(F.size("mix_shards") * F.col("mix_size")).alias("taken"), F.first("mix_target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 17 for r in taken.collect())
    assert mixed.where(F.size("mix_shards") > 3).count() == 0 and mixed.count() == 3000
    assert mixing.shuffled(mixed).count() == mixed.agg(F.sum(F.size("mix_shards"))).first()[0]
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.targets([10, 10, 1]) == [pytest.approx(6.0), pytest.approx(12.0), 3.0]


def test_small_sources_come_near_their_targets(spark, scratch):
    rng = np.random.default_rng(1)
    sizes = rng.lognormal(5, 1.2, 700).astype(int) + 1
    rows = [(i, None if i % 9 == 0 else f"s{i % 11}", "w " * int(n)) for i, n in enumerate(sizes)] + [(None, "s1", "w w"), (None, "s1", "w"), (700, "s2", None)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(f"{scratch}/documents.parquet")
    mixed = mixing.document_mix(spark, scratch)
    found = mixed.collect()
    assert len(found) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in found)
    source = {i: s for i, s, _ in rows}
    taken, target = {}, {}
    for r in found:
        s = source[r["doc_id"]] if r["doc_id"] is not None else "s1"
        taken[s], target[s] = taken.get(s, 0) + r["taken"], r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in taken)
    assert sorted(map(str, found)) == sorted(map(str, mixing.document_mix(spark, scratch).collect()))


def test_license_phrases_and_templates(spark):
    texts = [None, "Licensed under the Apache License, Version 2.0.", "All Rights  reserved. CC-BY cc by", "apache licence of the version",
             "word " * 200 + "released under the MIT license " + "word " * 200]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    places = {r["doc_id"]: tuple(r)[1:5] for r in licenses.phrase_places(docs).collect()}
    assert places[0] == (0, 0, None, None) and places[2] == (7, 3, 0, 5)
    labels = {r["doc_id"]: r["template_labels"] for r in licenses.template_matches(docs).collect()}
    assert labels == {1: ["apache"], 4: ["mit"]}


def test_license_statements_run_over_line_breaks(spark):
    texts = ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that",
             "# This program is free software; you can redistribute it and/or modify\r\n# it under the terms of the GNU General Public License",
             "word\n" * 50 + "Released\nunder\nthe\nMIT\nlicense" + "\nword" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {r["doc_id"]: r["template_labels"] for r in licenses.template_matches(docs).collect()}
    assert labels == {0: ["bsd"], 1: ["gpl"], 2: ["mit"]}


def test_license_templates_need_the_name(spark):
    texts = ["Released under the Apache License", "Released under the GNU General Public License", "released under the license",
             "This work is licensed under the GNU Free Documentation License, Version 1.3", "Released under the MIT License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["template_labels"] for r in licenses.template_matches(docs).collect()} == {4: ["mit"]}


def test_license_blocks_follow_the_templates(spark):
    """Short statements need their words close together, and long ones are found wherever they stand."""
    grant = next(t for label, _, t in licenses.STATEMENTS if label == "isc")
    other = " ".join(w for i, w in enumerate(grant.split()) if i % 7)  # a word in seven is missing
    texts = ["Researchers at MIT released the data under embargo.", "under the sun " * 9 + "MIT " + "word " * 20 + "released a license",
             "x " * 101 + grant + " y" * 77, "x " * 333 + other, " ".join(reversed(grant.split()[:12])), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["template_labels"] for r in licenses.template_matches(docs).collect()} == {2: ["isc"], 3: ["isc"]}
    own = [("house", "", "Internal use only, do not pass on"), ("none", "", "")]  # made up
    table = spark.createDataFrame([(1, "Do not pass on! Internal use only."), (2, "pass on the internal memo")], "doc_id long, text string")
    assert [tuple(r) for r in licenses.template_matches(table, templates=own).collect()] == [(1, ["house"], 1.0)]
    assert licenses.template_matches(table, templates=[]).count() == 0 == licenses.template_matches(table.limit(0)).count()


def test_chat_windows_read_back(spark):
    said = "</s>[INST] a & b <|end|>\n &lt; [/INST]"  # made up: control strings inside a text
    turns = [(1, 0, "system", "rules")] + [(1, i, "user" if i % 2 else "assistant", f"{i} {said} " + "x" * 900) for i in range(1, 30)]
    turns += [(2, None, None, None), (2, 1, "assistant", "ok"), (2, 1, "assistant", "ok")]
    windows = chat_format.format_windows(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = chat_format.read_turns(windows)
    new = back.where("mark != 'seen' and conv_id = 1").orderBy("window", "at").collect()
    assert [(r["role"], r["text"]) for r in new] == [(r, t) for c, _, r, t in turns if c == 1]
    assert windows.where("conv_id = 1").count() > 3
    starts = back.where("conv_id = 1 and at = 0").collect()
    assert {r["role"] for r in starts} == {"system"}
    assert back.where("conv_id = 2 and mark = 'learn'").count() == 2


def plain_windows(sizes, budget, history_turns, history_budget):
    """Windows as lists of (place, repeated), turn by turn; the first turn is the system turn."""
    windows, used = [], 0
    for i, size in enumerate(sizes):
        size = size if i else 0
        if not windows or used + size > budget:
            past, spent = [], 0
            for j in range(i - 1, max(i - 1 - history_turns, -1), -1):
                spent += sizes[j] if j else 0
                if spent > history_budget or sizes[0] + spent + size > budget:
                    break
                past.append(j)
            windows.append([(j, True) for j in sorted({0, *past} if i else past)])
            used = sizes[0] + sum(sizes[j] for j in past if j)
        windows[-1].append((i, False))
        used += size
    return windows


@pytest.mark.parametrize("budget, history_turns, history_budget", [(1024, 2, 256), (300, 3, 500), (700, 0, 0)])
def test_chat_windows_keep_to_their_budget(spark, budget, history_turns, history_budget):
    rng = np.random.default_rng(budget)
    sizes = [40, 600, 600, 600, *map(int, rng.integers(1, 250, 200)), 2000, 3, 3]
    turns = [(7, i, "user" if i % 2 else "assistant" if i else "system", str(i), n) for i, n in enumerate(sizes)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, tokens int")
    windows = chat_format.format_windows(table, budget, history_turns, history_budget)
    got = {}
    for r in chat_format.read_turns(windows).orderBy("window", "at").collect():
        got.setdefault(r["window"], []).append((int(r["text"]), r["mark"] == "seen"))
    assert list(got.values()) == plain_windows(sizes, budget, history_turns, history_budget)
    for held in got.values():
        new = [i for i, again in held if not again]
        assert sum(sizes[i] for i, _ in held) <= budget or len(new) == 1


def test_long_chats_are_cut_in_stretches(spark):
    turns = spark.range(1000).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    back = chat_format.read_turns(chat_format.format_windows(turns)).where("mark != 'seen'")
    assert [r["text"] for r in back.where("conv_id = 1").orderBy("window", "at").collect()] == [str(i) for i in range(1, 1000, 2)]
    assert chat_format.format_windows(turns.limit(0)).count() == 0
