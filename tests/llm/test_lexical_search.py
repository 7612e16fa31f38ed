"""Ranked lexical search against scores computed document by document. Texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from corrflow.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms_of(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_ranking(docs, items, k=20):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs, words = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = {}
    for item, text in items:
        scores = []
        for doc_id, c in counted:
            m = 100 - 25 + (25 * c.total() * n_docs) // words if words else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, doc_id))
        out.update({(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)})
    return out


@pytest.mark.parametrize("terms_at_once", [1 << 20, 40])
def test_equals_scoring_every_document(spark, make_docs, monkeypatch, terms_at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    draw = np.random.default_rng(4)
    words = ["Über", "naïve", "A1", "b", *(f"w{i}" for i in range(120))]
    rare = 1 / np.arange(1, len(words) + 1)

    def text(n):
        return " ".join(draw.choice(words, n, p=rare / rare.sum()))

    docs = [(i, text(int(draw.integers(1, 60)))) for i in range(500)] + [(500, text(20_000)), (501, None), (502, ""), (503, "  .,-"), (504, "WORD_word-word")]
    docs += [(600 + i, docs[3][1]) for i in range(50)]
    items = [(i, text(12)) for i in range(8)] + [(8, None), (9, "word WORD absent"), (10, "absent"), (11, docs[3][1]), (12, docs[500][1])]
    table = spark.createDataFrame([*items, items[2], (2, "~"), (None, "word")], "item_id long, text string").withColumnRenamed("text", "doc_id").withColumnRenamed("doc_id", "text")
    items[2] = (2, min(items[2][1], "~"))
    got = lexical_search.rank_documents(make_docs([*docs, (None, "word w1 w2")], ", score int, item_id int").repartition(3), table).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == plain_ranking(docs, items) and len(got) > 150


def test_empty_tables(spark, make_docs):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(make_docs([]), items).collect() == []
    assert lexical_search.rank_documents(make_docs([(1, "word")]), items.limit(0)).collect() == []
    assert [tuple(r) for r in lexical_search.rank_documents(make_docs([(1, "word")]), items).collect()] == [(1, 1, 1, 287 * 454545)]


def test_few_documents_are_scored_in_full(monkeypatch):
    draw, scored = np.random.default_rng(5), []
    vocabulary = np.arange(2000)
    weights = np.linspace(500, 9000, 2000).astype(np.int64)
    search = lexical_search.Search([(np.sort(draw.choice(vocabulary, 12, replace=False)), np.ones(12, np.int64)) for _ in range(20)], weights, 5)
    score = search._score
    monkeypatch.setattr(search, "_score", lambda i, left, *more: (scored.append(len(left)), score(i, left, *more)))
    for block in range(20):
        terms = np.concatenate([np.sort(draw.choice(vocabulary, 60, replace=False)) for _ in range(400)])
        search.add(np.arange(400) + 400 * block, np.repeat(np.arange(400), 60), terms, np.full(len(terms), 450_000))
    assert sum(scored) < 20 * 8000 / 3
