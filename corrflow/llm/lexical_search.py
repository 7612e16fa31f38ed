"""Ranked search for words: the documents that score highest for each query text.

A document is a sparse vector of impacts, one for each term of the queries it
holds, and a score is its inner product with the query. Each task orders the
vectors of a block of documents by length and cuts them into buckets. A bucket
is skipped for a query when even its longest vector, by the Cauchy-Schwarz
inequality, stays below the query's k-th best score so far. Inside a bucket, a
document is skipped when its impacts on the query's weightiest terms, and the
length of the rest, cannot reach that score. What is left is scored exactly, in
whole numbers.

Documents are read twice, once for the statistics of the corpus and once for
the search, and are never shuffled: tasks hand on only their best few for each
query. Queries go to the tasks in groups of bounded size, one group after the
other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from corrflow.llm.words import NOT_ALPHANUMERIC, split_words, text_blocks
from corrflow.session import work_path

# Query terms sent to the tasks at once.
TERMS_AT_ONCE = 1 << 20
DOCUMENTS_PER_BUCKET = 32
# Share of a query's weight whose terms are looked at before the others.
FIRST_SHARE = 0.9

_QUERY_TERMS = "item_id long, terms array<long>, counts array<long>"
# Keys under which the number of documents and of their words are counted beside the query terms.
_DOCUMENTS, _WORDS = -1, -2


def term_counts(column: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each text, how many words it has; then text, term and count of all distinct terms in turn.

    Terms are places in the sorted ``vocabulary``, other words being left out,
    or hashes where there is none.
    """
    words = split_words(column, NOT_ALPHANUMERIC, lower=True)
    hashes, sizes = words.hashes(), np.diff(words.first)
    owner = np.repeat(np.arange(len(column)), sizes)
    known = np.unique(hashes) if vocabulary is None else vocabulary
    place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
    inside = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
    pairs, counts = np.unique(owner[inside] * max(len(known), 1) + place[inside], return_counts=True)
    owner, place = np.divmod(pairs, max(len(known), 1))
    return sizes, owner, place if vocabulary is not None else known[place], counts


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each item, as hashes, and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_blocks(batch.column(1)):
                part = batch.slice(at, to - at)
                _, owner, terms, counts = term_counts(part.column(1))
                ends = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.ListArray.from_arrays(ends, pa.array(v.astype(np.int64))) for v in (terms.view(np.int64), counts))],
                                                 ["item_id", "terms", "counts"])

    return items.mapInArrow(run, _QUERY_TERMS)


def corpus_statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents that have words, all their words, and the documents that hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, words = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for at, to in text_blocks(batch.column(0)):
                sizes, _, terms, _ = term_counts(batch.column(0).slice(at, to - at), vocabulary)
                holding += np.bincount(terms, minlength=len(vocabulary))
                documents, words = documents + np.count_nonzero(sizes), words + int(sizes.sum())
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([_DOCUMENTS, _WORDS, *held], pa.int64()), pa.array([documents, words, *holding[held]], pa.int64())], ["term", "n"])

    counted = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(counted["term"].to_pylist(), counted["n"].to_pylist()))
    holding = np.zeros(len(vocabulary), np.int64)
    places = [t for t in found if t >= 0]
    holding[places] = [found[t] for t in places]
    return found.get(_DOCUMENTS, 0), found.get(_WORDS, 0), holding


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """Weight of each term: the rarer, the higher."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


def impacts(counts: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What each term adds to a score for each unit of its weight; more occurrences add less and less, and less in long documents."""
    length = np.array([75 + 25 * n * documents // words for n in sizes.tolist()], np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


class Search:
    """The best ``k`` documents of each query among those seen so far."""

    def __init__(self, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, k: int):
        self.k, self.weights = k, weights
        # Both vectors are scaled by the term's weight, which makes rare terms count in a document's length.
        self.scale = np.sqrt(np.maximum(weights, 1))
        self.queries = [(terms, counts * weights[terms]) for terms, counts in queries]
        self.first, self.others = [], []
        self.length, self.rest = np.zeros(len(queries)), np.zeros(len(queries))
        for i, (terms, own) in enumerate(self.queries):
            order = np.argsort(-own)
            n = int(np.searchsorted(np.cumsum(own[order]), FIRST_SHARE * own.sum())) + 1
            terms, scaled = terms[order], own[order] / self.scale[terms[order]]
            self.first.append((terms[:n], scaled[:n]))
            self.others.append((terms[n:], scaled[n:]))
            self.length[i], self.rest[i] = np.linalg.norm(scaled), np.linalg.norm(scaled[n:])
        self.least = np.ones(len(queries), np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        self.own = np.zeros(len(weights), np.int64)

    def add(self, ids: np.ndarray, owner: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        """Search one block: ``ids`` of its documents, and document, term and impact of all their terms in turn."""
        scaled = impact * self.scale[terms]
        square = np.bincount(owner, scaled ** 2, len(ids))
        order = np.argsort(-square, kind="stable")
        square = square[order]
        longest = np.sqrt(square[::DOCUMENTS_PER_BUCKET]) * (1 + 1e-9)
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        starts = np.searchsorted(owner, np.arange(len(ids) + 1))
        by_term = np.lexsort((rank[owner], terms))
        postings, places, values = terms[by_term], rank[owner[by_term]], scaled[by_term]
        highest = np.zeros(len(self.weights))
        begins = np.flatnonzero(np.diff(postings, prepend=-1))
        highest[postings[begins]] = np.maximum.reduceat(values, begins)
        for i in np.flatnonzero(longest[0] * self.length >= self.least):
            reach = DOCUMENTS_PER_BUCKET * int(np.count_nonzero(longest * self.length[i] >= self.least[i]))
            known, rest = np.zeros(len(square)), square.copy()
            first, weights = self.first[i]
            for a, b, weight in zip(np.searchsorted(postings, first), np.searchsorted(postings, first + 1), weights):
                known[places[a:b]] += weight * values[a:b]
                rest[places[a:b]] -= values[a:b] ** 2
            terms_left, weights_left = self.others[i]
            bound = known[:reach] + np.minimum(self.rest[i] * np.sqrt(np.maximum(rest[:reach], 0) + 1e-9 * square[:reach]), highest[terms_left] @ weights_left)
            self._score(i, order[:reach][bound * (1 + 1e-9) >= self.least[i]], ids, starts, terms, impact)

    def _score(self, i: int, left: np.ndarray, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, impact: np.ndarray) -> None:
        sizes = starts[left + 1] - starts[left]
        left, sizes = left[sizes > 0], sizes[sizes > 0]
        if not len(left):
            return
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(starts[left] - ends + sizes, sizes)
        own_terms, own_weights = self.queries[i]
        self.own[own_terms] = own_weights
        score = np.add.reduceat(self.own[terms[at]] * impact[at], ends - sizes)
        self.own[own_terms] = 0
        scores, found = (np.concatenate(pair) for pair in zip(self.best[i], (score[score >= self.least[i]], ids[left[score >= self.least[i]]])))
        chosen = np.lexsort((found, -scores))[:self.k]
        self.best[i] = scores[chosen], found[chosen]
        if len(chosen) == self.k:
            self.least[i] = scores[chosen[-1]]


def _search(docs: DataFrame, item_ids: list[int], queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: np.ndarray, k: int) -> DataFrame:
    documents, words, holding = corpus_statistics(docs, vocabulary)
    weights = term_weights(documents, holding)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(queries, weights, k)
        for batch in batches:
            for at, to in text_blocks(batch.column(1)):
                part = batch.slice(at, to - at)
                sizes, owner, terms, counts = term_counts(part.column(1), vocabulary)
                if len(terms):
                    search.add(part.column(0).to_numpy(), owner, terms, impacts(counts, sizes[owner], documents, words))
        for item, (scores, ids) in zip(item_ids, search.best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item, np.int64)), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each item's text.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. Equal scores rank by ``doc_id``; documents that share no term
    with an item aren't listed. Null texts have no terms. Documents or items
    without an id take no part. A document that is repeated is ranked as often;
    of items that share an id, the least text counts. Other columns are ignored.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).filter("doc_id is not null")
    asked = query_terms(items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
                             .filter("item_id is not null").groupBy("item_id").agg(F.min("text").alias("text")))
    groups = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // TERMS_AT_ONCE + 1
    found = []
    for group in range(groups):
        part = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow().combine_chunks()
        hashes = part["terms"].combine_chunks().flatten().to_numpy().view(np.uint64) if part.num_rows else np.zeros(0, np.uint64)
        vocabulary, places = np.unique(hashes, return_inverse=True)
        ends = np.cumsum([0, *part["terms"].combine_chunks().value_lengths().to_pylist()]) if part.num_rows else [0]
        counts = part["counts"].combine_chunks().flatten().to_numpy() if part.num_rows else hashes
        queries = [(places[a:b], counts[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        found.append(_search(docs, part["item_id"].to_pylist(), queries, vocabulary, k))
        if groups > 1:
            # Each group's queries leave the driver before the next ones come.
            path = work_path(docs.sparkSession, "ranked")
            found[-1].write.parquet(path)
            found[-1] = docs.sparkSession.read.parquet(path)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    merged = found[0]
    for more in found[1:]:
        merged = merged.unionAll(more)
    return merged.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
