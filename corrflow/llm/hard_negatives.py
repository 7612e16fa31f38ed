"""Hard negatives for contrastive training, with exact integer scores.

For an anchor vector, a positive is one of the nearest vectors of its own
label. A hard negative is a vector of another label that scores within a window
below the positive: near enough to be hard, not so near that its label is
doubtful.

Vectors are scaled and rounded down to whole numbers, so a score is an exact
inner product. Anchors and candidates are cut into blocks. Each pair of blocks
makes one tile of scores, by Strassen's recursion on 64-bit integers. A tile
keeps only its best few scores for each anchor. The best of two such selections
are the best of both tiles, so Spark merges them with a ranking that drops rows
before it shuffles them. The windows follow from the merged positives; a second
pass over the tiles fills them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ANCHORS_PER_BLOCK = 2048
ROWS_PER_BLOCK = 8192
# Anchors of a tile whose scores are held at once.
ANCHORS_AT_ONCE = 256
# Products with a side of at most this size are multiplied directly.
SMALL_SIDE = 32

_LEAST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integer matrices, by seven products of half the size where a plain product takes eight.

    Sides of odd length get a row or column of zeros. Sums that leave 64 bits
    wrap, and wrap back: the result is exact wherever it fits 64 bits itself.
    """
    if min(*a.shape, len(b)) <= SMALL_SIDE:
        return np.einsum("ik,jk->ij", a, b)
    rows, columns = len(a), len(b)
    a, b = (np.pad(m, [(0, n % 2) for n in m.shape]) if any(n % 2 for n in m.shape) else m for m in (a, b))
    i, j, k = len(a) // 2, len(b) // 2, a.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b21, b12, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    out = np.empty((2 * i, 2 * j), np.int64)
    top_left, top_right, low_left, low_right = out[:i, :j], out[:i, j:], out[i:, :j], out[i:, j:]
    # The seven products, each added where it belongs as soon as it is known.
    top_left[:] = low_right[:] = strassen(a11 + a22, b11 + b22)
    low_left[:] = part = strassen(a21 + a22, b11)
    low_right -= part
    top_right[:] = part = strassen(a11, b12 - b22)
    low_right += part
    part = strassen(a22, b21 - b11)
    top_left += part
    low_left += part
    part = strassen(a11 + a12, b22)
    top_left -= part
    top_right += part
    low_right += strassen(a21 - a11, b11 + b12)
    top_left += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def best_of_tile(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest allowed scores; of equal scores, those in the first columns."""
    scores, every, found = np.where(allowed, scores, _LEAST), np.arange(len(scores)), []
    for _ in range(min(k, scores.shape[1])):
        best = scores.argmax(axis=1)
        real = scores[every, best] > _LEAST
        found.append((every[real], best[real]))
        scores[every, best] = _LEAST
    return tuple(np.concatenate(parts) for parts in zip(*found))


def scaled_vectors(rows: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one for each id, components multiplied by ``scale`` and rounded down."""
    usable = (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
                  .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull())
                  .filter(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
                  # Scores of what is left fit 64 bits: none is beyond the longer vector's product with itself.
                  .filter(F.aggregate("vector", F.lit(0.0), lambda total, x: total + (x * scale) * (x * scale)) < float(1 << 62)))
    whole = usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.label", "row.vector")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, from_percent: int = 50, to_percent: int = 95,
                        scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: the hard negatives of each anchor and positive.

    ``is_anchor`` selects anchors by ``vec_id``. An anchor's positives are its
    ``positives`` best rows of the same label, itself left out. Their negatives
    are the ``negatives`` best rows of other labels whose score is between
    ``from_percent`` and ``to_percent`` of the positive's. Equal scores go by
    id. Every row is compared with every anchor.

    Rows without an id or label, or with a vector that is null or holds nulls
    or non-finite numbers, take no part; nor do vectors too long for scores of
    64 bits, or of another number of components than most. Of rows that share
    an id, the least label and vector count. Other columns are ignored.
    """
    whole = scaled_vectors(rows, scale, vec_id, vector, label)
    sizes = (whole.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors"))
                  .orderBy(F.desc("rows"), "size").first())
    size, n, n_anchors = sizes or (0, 0, 0)
    whole = whole.filter(F.size("vector") == size)
    anchors = whole.filter(is_anchor)
    row_blocks, anchor_blocks = n // ROWS_PER_BLOCK + 1, n_anchors // ANCHORS_PER_BLOCK + 1

    def block(count: int, of: str = "vec_id") -> Column:
        return F.pmod(F.xxhash64(of), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    candidates = (whole.select(*[F.col(c).alias(f"row_{c}") for c in whole.columns])
                       .withColumn("row_block", block(row_blocks, "row_vec_id")).withColumn("anchor_block", every(anchor_blocks)))

    def over_tiles(anchors: DataFrame, select: Callable, schema: str) -> DataFrame:
        """What ``select`` picks from the scores of each pair of blocks."""
        names = [field.split()[0] for field in schema.split(", ")]

        def run(own: pa.Table, there: pa.Table) -> pa.Table:
            found = [[np.zeros(0, np.int64)] * len(names)]
            if own.num_rows and there.num_rows:
                there = there.sort_by("row_vec_id")
                ids, labels, vectors = there["row_vec_id"].to_numpy(), there["row_label"].to_numpy(), _matrix(there["row_vector"])
                for at in range(0, own.num_rows, ANCHORS_AT_ONCE):
                    part = own.slice(at, ANCHORS_AT_ONCE)
                    same = part["label"].to_numpy()[:, None] == labels
                    found += select(part, ids, same, strassen(_matrix(part["vector"]), vectors))
            return pa.table(dict(zip(names, map(np.concatenate, zip(*found)))))

        blocks = anchors.withColumn("anchor_block", block(anchor_blocks)).withColumn("row_block", every(row_blocks))
        return (blocks.groupBy("row_block", "anchor_block").cogroup(candidates.groupBy("row_block", "anchor_block")).applyInArrow(run, schema))

    def nearest_of_label(part: pa.Table, ids: np.ndarray, same: np.ndarray, scores: np.ndarray) -> list:
        anchor = part["vec_id"].to_numpy()
        i, j = best_of_tile(scores, same & (anchor[:, None] != ids), positives)
        return [(anchor[i], ids[j], scores[i, j])]

    def within_windows(part: pa.Table, ids: np.ndarray, same: np.ndarray, scores: np.ndarray) -> list:
        anchor, owner = part["vec_id"].to_numpy(), np.repeat(np.arange(part.num_rows), part["positives"].combine_chunks().value_lengths().to_numpy())
        positive = part["positives"].combine_chunks().flatten()
        positive_id, positive_score = positive.field("positive_id").to_numpy(), positive.field("positive_score").to_numpy()
        hundreds, rest = np.divmod(positive_score, 100)
        low, high = from_percent * hundreds - (-from_percent * rest // 100), to_percent * hundreds + to_percent * rest // 100
        found = []
        for place in range(positives):
            # One positive of each anchor at a time, so that a tile is held once.
            chosen = np.flatnonzero(np.arange(len(owner)) - np.searchsorted(owner, owner) == place)
            own = scores[owner[chosen]]
            inside = ~same[owner[chosen]] & (own >= low[chosen, None]) & (own <= high[chosen, None])
            i, j = best_of_tile(own, inside, negatives)
            found.append((anchor[owner[chosen[i]]], positive_id[chosen[i]], ids[j], positive_score[chosen[i]], own[i, j]))
        return found

    def best(found: DataFrame, k: int, score: str, other: str, *of: str) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy(*of).orderBy(F.desc(score), other))).filter(F.col("rank") <= k)

    near = over_tiles(anchors, nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    near = (best(near, positives, "positive_score", "positive_id", "anchor_id")
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    windows = over_tiles(anchors.join(near, "vec_id"), within_windows,
                         "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return (best(windows, negatives, "negative_score", "negative_id", "anchor_id", "positive_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
