"""Hard negatives against a plain search over all rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corrflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, positives int, row string"


def plain_negatives(rows, is_anchor):
    whole = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, v, label in rows]
    found = {}
    for anchor, label, v in whole:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in whole if i != anchor)
            for p, positive, _ in [s for s in scored if s[2] == label][:5]:
                inside = [(i, -n) for n, i, other in scored if other != label and 50 * -p <= 100 * -n <= 95 * -p][:3]
                found.update({(anchor, positive, rank): (i, -p, n) for rank, (i, n) in enumerate(inside, 1)})
    return found


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 70, 65), (64, 100, 40), (35, 34, 131)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(3)
    a, b = (draw.integers(-2 ** 28, 2 ** 28, (n, shape[2])) for n in shape[:2])
    assert (hard_negatives.strassen(a, b) == a @ b.T).all()


@pytest.mark.parametrize("dimensions", [1, 5, 64])
def test_equals_a_plain_search(spark, monkeypatch, dimensions):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", 12)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 5)
    draw = np.random.default_rng(dimensions)
    vectors = (draw.normal(size=(300, dimensions)) + 1).astype(np.float32)
    vectors[100:180] = vectors[7]
    vectors[5] = 0
    rows = [(i, v.tolist(), int(draw.integers(3))) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (910, rows[7][1], None), (None, rows[7][1], 1), (920, [float("nan")] * dimensions, 1), (930, [None] * dimensions, 1),
           (940, [1e30] * dimensions, 1), (950, [], 1), (960, [1.0] * 99, 1), rows[20], rows[100]]
    table = spark.createDataFrame([(*r, "x", 1, "y") for r in rows + odd], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {(r.anchor_id, r.positive_id, r["rank"]): (r.negative_id, r.positive_score, r.negative_score) for r in got} == plain_negatives(rows, lambda i: i % 10 == 0)
    assert len(got) == len({(r.anchor_id, r.positive_id, r["rank"]) for r in got})


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0], 1, "", 0, ""), (1, [1.0], 1, "", 0, ""), (2, [0.7], 2, "", 0, "")], SCHEMA)
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") == 0)
    assert [tuple(r) for r in got.collect()] == [(0, 1, 1, 2, 256 * 256, 256 * 179)]
    for part in (table.filter("vec_id < 2"), table.filter("vec_id > 0"), table.limit(0)):
        assert hard_negatives.mine_hard_negatives(part, F.col("vec_id") == 0).collect() == []
