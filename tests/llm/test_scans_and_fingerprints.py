"""Licence scan, weighted fingerprints, quoted threads and vector search. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corrflow.llm import license_scan, quote_threads, vector_search, weighted_sampling


def test_licence_phrases_and_notices(make_docs):
    mit = next(t.text for t in license_scan.NOTICES if t.label == "mit").split()
    changed = mit[:10] + ["really"] + mit[10:20] + mit[21:]
    texts = [None, "", "Under the MIT-License, or Apache  License 2.0; mit\nLICENSE", "General Public license", "mit licenses, the license of mit", "x " * 50 + " ".join(changed),
             "mité license", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r for r in license_scan.scan_licences(make_docs([*enumerate(texts), (2, texts[2])], ", label int, key int")).collect()}
    assert (got[2].n_words, got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels) == (11, 3, 2, 9, "apache,mit")
    assert (got[3].n_base, got[3].first_word, got[3].base_labels, got[3].score) == (1, 0, "gpl", 1.0)
    for i in (0, 1, 4, 6):
        assert (got[i].n_base, got[i].first_word, got[i].labels, got[i].score) == (0, None, "", 0.0)
    assert got[0].n_words == 0 and got[5].labels == "mit" and got[5].base_labels == "" and 0.7 <= got[5].score < 1
    assert got[7].labels == "cc-by-nc"
    assert license_scan.scan_licences(make_docs([])).collect() == []


def test_notices_are_found_with_one_word_added_or_changed(make_docs):
    cases = [("cc-by-nc", "Licensed under the CC BY-NC 4.0 license"), ("", "Licensed under ABC 4.0"), ("", "This is free software released into the public domain"),
             ("", "This Source Code Form is subject to the terms of the Foo Bar license, v. 2.0"),
             ("", "Licensed under the license of Acme, version 2.0 (the license); you may not use this file except in compliance with the license."
                  " You may obtain a copy of the license at")]
    for notice in license_scan.NOTICES:
        words = notice.text.split()
        # Another word in the licence's name makes another licence.
        name = [*notice.name.split(), *notice.label.split("-")]
        cases += [(notice.label, " ".join(words[:i] + ["really"] + words[i:])) for i in range(len(words) + 1)]
        cases += [(notice.label, " ".join(words[:i] + ["really"] + words[i + 1:])) for i in range(len(words)) if words[i] not in name]
    found = {r.doc_id: r.labels for r in license_scan.scan_licences(make_docs([(i, text) for i, (_, text) in enumerate(cases)])).collect()}
    wrong = [(label, text, found[i]) for i, (label, text) in enumerate(cases)
             if label != ",".join(x for x in found[i].split(",") if label != "lgpl" or x != "gpl")]
    assert wrong == []


def test_collisions_follow_generalised_jaccard(make_docs):
    a, b = {f"{'x' * (i % 9)}{i}" for i in range(60)}, {f"{'x' * (i % 9)}{i}" for i in range(25, 90)}
    rows = make_docs([(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(sorted(a, reverse=True)))])
    got = {r.doc_id: np.array(r.text) for r in weighted_sampling.fingerprints(rows, ["doc_id"], ["text"], slots=100).collect()}
    assert (got[1] == got[3]).all()
    true = sum(map(len, a & b)) / sum(map(len, a | b))
    assert abs((got[1] == got[2]).mean() - true) < 0.17


def test_word_counts_tell_texts_apart(make_docs):
    texts = ["alpha " + "gamma " * 200, "alpha " * 200 + "gamma", None, " ", "alpha " * 100 + "gamma"]
    rows = make_docs(list(enumerate(texts)), ", version int, term int").withColumn("again", F.col("text"))
    got = {r.doc_id: r for r in weighted_sampling.fingerprints(rows, ["doc_id"], ["text", "again"], slots=200).collect()}
    assert all(r.text == r.again for r in got.values()) and set(got[2].text) == set(got[3].text) == {0}

    def alike(i, j):
        return np.mean(np.array(got[i].text) == np.array(got[j].text))

    assert alike(0, 1) < 0.05 and abs(alike(1, 4) - 101 / 201) < 0.15
    assert weighted_sampling.fingerprints(make_docs([]), ["doc_id"], ["text"]).collect() == []


def test_replies_are_linked_and_freed_of_quotes(spark):
    rows = [(1, 1, "Shall we meet?\nOn Monday"), (1, 2, "> shall  we meet?\nYes"), (1, 3, ">> Shall we meet?\n> Yes\nGood"), (1, 4, "> Shall we meet?\nNo"),
            (1, 5, "> never written\nHello"), (2, 9, "> Shall we meet?\nOther list"), (1, 4, "> Shall we meet?\nNo"), (None, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("parent", F.lit("x"))
    got = [tuple(r) for r in quote_threads.rebuild_conversations(messages).collect()]
    # The message without a name has a number of its own.
    unnamed = got.pop(0)
    assert unnamed[:1] + unnamed[2:3] + unnamed[4:] == (-1, 0, None, "") and unnamed[1] == unnamed[3] < 0
    assert got == [(1, 1, 0, 1, None, "Shall we meet?\nOn Monday"), (1, 1, 1, 2, 1, "Yes"), (1, 1, 1, 4, 1, "No"), (1, 1, 2, 3, 2, "Good"),
                   (1, 5, 0, 5, None, "Hello"), (2, 9, 0, 9, None, "Other list")]
    chain = spark.createDataFrame([(1, i, f"> line {i - 1}\nline {i}") for i in range(40)], messages.drop("parent").schema)
    assert [(r.root, r.depth) for r in quote_threads.rebuild_conversations(chain).collect()] == [(0, i) for i in range(40)]


def test_every_different_message_comes_out(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, 1, 2]), draw.choice([None, 1, 2, 3]), draw.choice([None, "", "yes", "> yes\nno", "no", "> no\n> yes"])) for _ in range(200)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    got = quote_threads.rebuild_conversations(messages).collect()
    different = {(-1 if g is None else g, turn, text or "") for g, turn, text in rows}
    assert len(got) == len(different) == len({(r.group, r.message) for r in got})

    def own(text):
        return "\n".join(line for line in text.split("\n") if not line.startswith(">"))

    assert Counter((r.group, r.text) for r in got) == Counter((g, own(text)) for g, _, text in different)
    least = {(g, turn): min(text for a, b, text in different if (a, b) == (g, turn)) for g, turn, _ in different if turn is not None}
    assert {(r.group, r.message): r.text for r in got if r.message > 0} == {name: own(text) for name, text in least.items()}


def test_a_repeated_answer_is_linked_to_its_latest_writer(spark, monkeypatch):
    # Made-up chats; the second quotes a message of which one line was repeated later.
    chat = ["a", "> a\nok", "> ok\nb", "> b\nok", "> ok\nc"]
    rows = [(1, i, text) for i, text in enumerate(chat)] + [(2, 0, "thanks\nplan"), (2, 1, "thanks"), (2, 2, "> thanks\n> plan\nyes")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    for numbers in (10_000, 2):
        monkeypatch.setattr(quote_threads, "NUMBERS_PER_BUCKET", numbers)
        parents = {(r.group, r.message): r.parent for r in quote_threads.rebuild_conversations(messages).collect()}
        assert parents == {(1, 0): None, (1, 1): 0, (1, 2): 1, (1, 3): 2, (1, 4): 3, (2, 0): None, (2, 1): None, (2, 2): 0}


@pytest.mark.parametrize("dimensions", [3, 64])
def test_neighbours_equal_a_full_scan(spark, monkeypatch, dimensions):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERIES_PER_BLOCK", 20)
    vectors = np.random.default_rng(2).normal(size=(400, dimensions)).astype(np.float32)
    vectors[50:80] = vectors[20]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * dimensions), (1040, [float("nan")] * dimensions), (1060, [None] * dimensions), (1080, []), (None, vectors[0].tolist()), rows[20]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("vector", F.lit(1))
    got = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got}
    right = 0
    for q in range(0, 400, 20):
        scores = (vectors.astype(float) * vectors[q].astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        right += sum(found[q, k + 1] == (i, scores[i]) for k, i in enumerate(best))
    assert len(got) == 200 and right >= 190
    assert vector_search.nearest_vectors(table.limit(0), F.lit(True)).collect() == []
