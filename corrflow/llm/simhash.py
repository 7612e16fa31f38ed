"""SimHash near-duplicates: link documents whose 64-bit fingerprints differ in few bits.

Distinct fingerprints are embedded as the bit counts of their segments. The
Manhattan distance of two such vectors never exceeds the Hamming distance, so
links are looked for only between vectors that are close:

* The segments form ``radius + 3`` groups. If two vectors are at most
  ``radius`` apart, they agree in at least three groups; each choice of three
  groups gives a grid of cells, and a pair shares a cell of some grid.
* Pairs of a cell are checked by Manhattan distance, then by exact bit distance.
* A cell with many fingerprints isn't paired up. Its members go to their
  neighbours at half the radius instead: two fingerprints are linked exactly
  if they meet at a common point between them. Everything that meets at one
  point is linked to the least of it, which keeps all connections with one
  link for each member.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.operators.components import connected_components
from corrflow.session import checkpoint_root

SEGMENT_BITS = 2
CELL_PAIRS_UP_TO = 32


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of a text: a bit is set if more than half of the shingle hashes have it set.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in map(b" ".join, shingles)), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        bits = np.unpackbits(hashes[at:at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def _row_hash(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                 seed: int = 42) -> DataFrame:
    """``doc_id``, a hash of id and text, and the fingerprint ``bits`` (a signed long) of every whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                                             ["doc_id", "row_hash", "bits"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), _row_hash(doc_id, text).alias("row_hash"),
                        F.col(text).cast("string").alias("text"))
                .mapInArrow(run, "doc_id long, row_hash long, bits long"))


def _segment_counts(bits: Column) -> list[Column]:
    mask = (1 << SEGMENT_BITS) - 1
    return [F.bit_count(F.shiftrightunsigned(bits, at).bitwiseAND(F.lit(mask))) for at in range(0, 64, SEGMENT_BITS)]


def _cells(bits: Column, radius: int) -> Column:
    """The grid cells of a fingerprint, each with the number of its grid."""
    counts = _segment_counts(bits)
    groups = [counts[k::radius + 3] for k in range(radius + 3)]
    packed = []
    for group in groups:
        value = F.lit(0).cast("long")
        for count in group:
            value = value * (SEGMENT_BITS + 1) + count
        packed.append(value)
    return F.array(*[F.struct(F.lit(n).alias("grid"), *[packed[k].alias(f"c{j}") for j, k in enumerate(chosen)])
                     for n, chosen in enumerate(combinations(range(radius + 3), 3))])


def fingerprint_links(distinct: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``src, dst`` between distinct fingerprints (column ``bits``) that connect all within ``max_distance`` bits.

    Two fingerprints within the distance are always connected, by a link of
    their own or through others that are within it. ``max_distance`` is 0 to 2.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    cells = distinct.select("bits", F.explode(_cells(F.col("bits"), max_distance)).alias("cell"))
    large = cells.groupBy("cell").agg(F.count("*").alias("n")).filter(F.col("n") > CELL_PAIRS_UP_TO).select("cell")
    # A pair is found in any small cell it shares; if all its cells are large, both go the other way.
    small = cells.join(large, "cell", "left_anti")
    left, right = small.alias("a"), small.alias("b")
    a, b = F.col("a.bits"), F.col("b.bits")
    manhattan = sum((F.abs(x - y) for x, y in zip(_segment_counts(a), _segment_counts(b))), F.lit(0))
    pairs = (left.join(right, (F.col("a.cell") == F.col("b.cell")) & (a < b))
                 .filter((manhattan <= max_distance) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
                 .select(a.alias("src"), b.alias("dst")))
    if max_distance == 0:
        return pairs
    crowded = cells.join(large, "cell", "left_semi").select("bits").distinct()
    flips = [0, *(1 << k if k < 63 else -(1 << 63) for k in range(64))]
    if max_distance == 1:
        # The meeting point is the other fingerprint itself.
        steps = F.array(*[F.col("bits").bitwiseXOR(F.lit(f)) for f in flips[1:]])
        near = crowded.select(F.col("bits").alias("src"), F.explode(steps).alias("dst"))
        return pairs.unionByName(near.filter("src < dst").join(crowded, F.col("dst") == F.col("bits"), "left_semi"))
    points = crowded.select("bits", F.explode(F.array(*[F.col("bits").bitwiseXOR(F.lit(f)) for f in flips])).alias("point"))
    least = points.groupBy("point").agg(F.min("bits").alias("src"), F.count("*").alias("n")).filter("n > 1")
    return pairs.unionByName(points.join(least, "point").filter(F.col("bits") != F.col("src")).select("src", F.col("bits").alias("dst")))


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_distance: int, seed: int) -> DataFrame:
    """Each row's ``doc_id, row_hash, bits`` with ``first``, the least row of its group (rows with an id before others)."""
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, doc_id, text, shingle_words, seed).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_hash")
    # Each is read many times further on; without checkpoints every use would repeat the whole plan before it.
    distinct = marked.groupBy("bits").agg(F.min(order).alias("least")).checkpoint()
    reached = connected_components(fingerprint_links(distinct.select("bits"), max_distance).checkpoint())
    # Fingerprints without a link are components of their own.
    grouped = (distinct.join(reached, distinct["bits"] == reached["node"], "left")
                       .select("bits", "least", F.coalesce("component", "bits").alias("component")))
    named = grouped.groupBy("component").agg(F.min("least").alias("first"))
    return marked.join(grouped.join(named, "component").select("bits", "first"), "bits")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_distance: int = 2, seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits. ``component_id`` is the least
    id that links of at most ``max_distance`` differing bits reach. Null and
    empty texts have fingerprint zero and are linked like any other. Repeated
    rows stay repeated. A group in which no row has an id has a null
    ``component_id``. Other columns of ``docs`` are ignored.
    """
    return (_grouped(docs, doc_id, text, shingle_words, max_distance, seed)
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_distance: int = 2, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, all columns kept, with one document left of each near-duplicate group.

    That is the one with the least id; of rows repeated under it, one. A group
    without any id keeps one row too.
    """
    kept = (_grouped(docs, doc_id, text, shingle_words, max_distance, seed)
            .select(F.col("first.row_hash").alias("_kept_hash"), F.col("first.doc_id").alias("_kept_id")).distinct())
    marked = docs.withColumns({"_row_hash": _row_hash(doc_id, text), "_row_id": F.col(doc_id).cast("long")})
    is_kept = (F.col("_row_hash") == F.col("_kept_hash")) & F.col("_row_id").eqNullSafe(F.col("_kept_id"))
    return marked.join(kept, is_kept, "left_semi").dropDuplicates(["_row_hash", "_row_id"]).drop("_row_hash", "_row_id")
