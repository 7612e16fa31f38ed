"""Toxicity scores from a small convolutional text classifier, trained in numpy.

A word's vector is the sum of two hashed embeddings: of the whole word and of
its first letters, so an unseen form of a known stem is recognised. Filters
over one, two and three words are max-pooled over the whole text, and a
logistic layer on top gives the score. Scores are calibrated on labelled
texts kept out of training; the same texts give a threshold by language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corrflow.llm import words as W

BUCKETS = 1 << 16
STEM_BYTES = 5
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
LABELLED_TEXTS = 3000
TRAINING_STEPS = 600
BATCH_TEXTS = 32
EVIDENCE = 2.5


@dataclass
class Classifier:
    """``kernels[w]`` has the shape (w words, dimensions, filters)."""

    embeddings: np.ndarray
    kernels: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def responses(self, buckets: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each width, every filter's response at every word; where the text ends too soon, minus infinity."""
        vectors = self.embeddings[buckets[:, 0]] + self.embeddings[buckets[:, 1]]
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(buckets))
        for at, width in enumerate(WIDTHS):
            out = np.full((len(buckets), FILTERS), -np.inf, np.float32)
            n = len(buckets) - width + 1
            if n > 0:
                out[:n] = sum(vectors[k:n + k] @ self.kernels[width][k] for k in range(width)) + self.bias[at]
            out[left < width] = -np.inf
            yield width, out

    def pooled(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each filter's largest response to each text, 0 at least."""
        has_words = np.diff(first) > 0
        out = np.zeros((len(has_words), len(WIDTHS) * FILTERS), np.float32)
        if len(buckets):
            out[has_words] = np.concatenate([np.maximum.reduceat(r, first[:-1][has_words]) for _, r in self.responses(buckets, first)], axis=1)
        return np.maximum(out, 0)

    def score(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        raw = self.pooled(buckets, first) @ self.weights + self.offset
        return _sigmoid((self.scale * raw + self.shift).astype(np.float64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding numbers of each word (whole, first letters), and where each text's words begin."""
    split = W.split_words(texts, W.NOT_ALPHANUMERIC, lower=True)
    numbers = [(h % np.uint64(BUCKETS)).astype(np.int32) for h in (split.hashes(), W.mixed(split.hashes(STEM_BYTES)))]
    return np.stack(numbers, axis=1), split.first


def _evidence(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How far each bucket leans to toxic texts, in standard deviations beyond ``EVIDENCE``; most are 0."""
    counts = np.zeros((2, BUCKETS))
    for words, label in zip(texts, toxic):
        counts[int(label), np.unique(words)] += 1
    share = toxic.mean()
    seen = counts.sum(axis=0)
    lean = (counts[1] - share * seen) / np.sqrt(share * (1 - share) * seen + 1)
    return np.sign(lean) * np.maximum(np.abs(lean) - EVIDENCE, 0)


def train(texts: list[np.ndarray], toxic: np.ndarray, seed: int = 1) -> Classifier:
    """Fit the classifier to texts given as ``word_buckets`` (one array each) by stochastic gradient descent with Adam."""
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.01, (BUCKETS, DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.tanh(_evidence(texts, toxic) / 4)
    kernels = {w: rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in kernels.values():
        kernel[:, 0, :] = np.abs(kernel[:, 0, :]) + 0.5
    model = Classifier(embeddings, kernels, np.zeros((len(WIDTHS), FILTERS), np.float32),
                       np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0)
    offset = np.array([model.offset], np.float32)
    trained = [*kernels.values(), model.bias, model.weights, offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in trained]
    groups = [np.flatnonzero(toxic == label) for label in (0, 1)]
    for step in range(1, TRAINING_STEPS + 1):
        chosen = np.concatenate([rng.choice(g, BATCH_TEXTS // 2) for g in groups if len(g)])
        buckets = np.concatenate([texts[i] for i in chosen])
        first = np.concatenate([[0], np.cumsum([len(texts[i]) for i in chosen])])
        model.offset = float(offset[0])
        peaks = [(width, [r[a:b].argmax(axis=0) + a if b > a else None for a, b in zip(first[:-1], first[1:])], r)
                 for width, r in model.responses(buckets, first)]
        pooled = np.zeros((len(chosen), len(WIDTHS) * FILTERS), np.float32)
        for at, (_, places, r) in enumerate(peaks):
            for i, place in enumerate(places):
                if place is not None:
                    pooled[i, at * FILTERS:(at + 1) * FILTERS] = np.maximum(r[place, np.arange(FILTERS)], 0)
        error = (_sigmoid(pooled @ model.weights + model.offset) - toxic[chosen]).astype(np.float32) / len(chosen)
        slopes = [np.zeros_like(p) for p in trained]
        slopes[-1][0], slopes[-2][:] = error.sum(), error @ pooled + 1e-4 * model.weights
        back = error[:, None] * model.weights * (pooled > 0)
        for at, (width, places, _) in enumerate(peaks):
            for i, place in enumerate(places):
                part = back[i, at * FILTERS:(at + 1) * FILTERS]
                if place is None or not part.any():
                    continue
                slopes[len(WIDTHS)][at] += part
                for k in range(width):
                    numbers = buckets[np.minimum(place + k, len(buckets) - 1)]
                    vectors = embeddings[numbers[:, 0]] + embeddings[numbers[:, 1]]
                    slopes[at][k] += vectors.T * part
                    change = -0.5 * part[:, None] * kernels[width][k].T
                    np.add.at(embeddings, numbers[:, 0], change)
                    np.add.at(embeddings, numbers[:, 1], change)
        for value, slope, (mean, square) in zip(trained, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            value -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    model.offset = float(offset[0])
    return model


def calibrate(model: Classifier, texts: list[np.ndarray], toxic: np.ndarray, langs: list[str | None], toxic_share: float) -> None:
    """Turn raw outputs into probabilities by logistic regression, then set the best threshold of each language.

    Texts are weighted so that toxic ones have the share they have among all
    labels. Null names the threshold of languages with too few labelled texts.
    """
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    raw = (model.pooled(np.concatenate(texts), first) @ model.weights + model.offset).astype(np.float64)
    weight = np.where(toxic == 1, toxic_share / max(toxic.sum(), 1), (1 - toxic_share) / max((toxic == 0).sum(), 1)) * len(toxic)
    # Targets a little inside 0 and 1 keep the slope finite when both classes are apart.
    target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((toxic == 0).sum() + 2))
    inputs = np.stack([raw, np.ones_like(raw)], axis=1)
    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = _sigmoid(inputs @ fit)
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, inputs.T @ (weight * (p - target)) + 1e-3 * (fit - [1, 0])), -1, 1)
    model.scale, model.shift = max(float(fit[0]), 0.05), float(fit[1])
    scores = _sigmoid(model.scale * raw + model.shift)
    for lang in {None, *langs}:
        own = np.array([lang is None or x == lang for x in langs])
        if lang is None or (own & (toxic == 1)).sum() >= 10:
            tried = np.unique(np.round(scores[own], 3))
            hits = [(weight * (own & (scores >= t) & (toxic == 1))).sum() for t in tried]
            model.thresholds[lang] = float(tried[np.argmax([2 * h / ((weight * (own & (scores >= t))).sum() + (weight * (own & (toxic == 1))).sum() + 1e-9)
                                                             for h, t in zip(hits, tried)])])


def fit_classifier(docs: DataFrame, labels: DataFrame, most_texts: int = LABELLED_TEXTS) -> Classifier:
    """Train on up to ``most_texts`` labelled texts of each class, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; nulls are ignored). A
    quarter of the texts isn't trained on but calibrates. Without toxic or
    without clean labels nothing can be learnt, and every score is the share
    of toxic labels.
    """
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts) for label in (0, 1)]
    # At most 2 * most_texts rows, whatever the size of the corpus.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]).dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "_labelled"))
    rows = (docs.select("doc_id", "text", "lang").join(sample, F.col("doc_id") == F.col("_labelled"))
                .withColumn("held_back", F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(4)) == 0))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        model = _fit_sample(pa.Table.from_batches(batches), share) if batches else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    # The sample is bounded, so one task can train on it; only the model comes to the driver.
    fitted = [m for m in (pickle.loads(r["model"]) for r in rows.repartition(1).mapInArrow(fit, "model binary").collect()) if m]
    return fitted[0] if fitted else _unlearnt(share)


def _unlearnt(toxic_share: float) -> Classifier:
    """A classifier that gives every text the share of toxic labels."""
    return Classifier(np.zeros((BUCKETS, DIMENSIONS), np.float32), {w: np.zeros((w, DIMENSIONS, FILTERS), np.float32) for w in WIDTHS},
                      np.zeros((len(WIDTHS), FILTERS), np.float32), np.zeros(len(WIDTHS) * FILTERS, np.float32),
                      shift=float(np.log((toxic_share + 1e-6) / (1 - toxic_share + 1e-6))), thresholds={None: 0.5})


def _fit_sample(rows: pa.Table, toxic_share: float) -> Classifier | None:
    """Train and calibrate on labelled rows; None if a class is missing."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    held_back = rows["held_back"].to_numpy()
    if not all((toxic[held] == label).any() for held in (held_back, ~held_back) for label in (0, 1)):
        return None
    column, texts = rows["text"].combine_chunks(), []
    for at, to in W.text_blocks(column):
        buckets, first = word_buckets(column.slice(at, to - at))
        texts += np.split(buckets, first[1:-1])

    def pick(values: list, held: np.ndarray) -> list:
        return [v for v, h in zip(values, held) if h]

    model = train(pick(texts, ~held_back), toxic[~held_back])
    calibrate(model, pick(texts, held_back), toxic[held_back], pick(rows["lang"].to_pylist(), held_back), toxic_share)
    return model


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", lang: str | None = "lang") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, from the whole text alone) and ``toxic`` (by the threshold of its language).

    Every row and column stays; columns ``score`` and ``toxic`` are replaced.
    Null and empty texts are scored as texts without words.
    """
    def run(texts: pa.Array) -> pa.Array:
        found = [model.score(*word_buckets(texts.slice(at, to - at))) for at, to in W.text_blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    threshold = F.lit(model.thresholds[None])
    for name, value in model.thresholds.items():
        if lang and name is not None:
            threshold = F.when(F.col(lang) == name, F.lit(value)).otherwise(threshold)
    scored = docs.withColumn("score", F.arrow_udf(run, "double")(F.coalesce(F.col(text).cast("string"), F.lit(""))))
    return scored.withColumn("toxic", F.col("score") >= threshold)
