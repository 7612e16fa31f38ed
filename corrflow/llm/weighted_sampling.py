"""Document fingerprints by consistent weighted sampling.

A document is a weighted set of terms: its distinct words, each weighted by how
often it occurs times its length, since a long word tells more about a text. For
each slot of the fingerprint every term draws r and c from Gamma(2, 1) and b
from Uniform(0, 1), all derived from the term's hash. With weight w it scores

    t = floor(ln w / r + b),   ln a = ln c - r (t - b + 1)

and the term of least a, with its t, is the slot's sample. Two documents
agree in a slot with a probability equal to their generalised Jaccard
similarity, sum of min(w) / sum of max(w) over all terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 32
# Longer words weigh no more than words of so many characters.
LONGEST = 255

# Bits of a uniform number; a 64-bit hash gives three of them.
_BITS = 21


def _uniforms(seeded: Column) -> list[Column]:
    """Three numbers strictly between 0 and 1 from the bits of a hash."""
    mask, scale = (1 << _BITS) - 1, float(1 << _BITS)
    return [(F.shiftrightunsigned(seeded, at).bitwiseAND(F.lit(mask)) + F.lit(0.5)) / F.lit(scale) for at in (0, _BITS, 2 * _BITS)]


def _sample(term: Column, log_weight: Column, slot: int) -> Column:
    """A term's score in a slot and its sample, packed so that the least number is the slot's winner."""
    u1, u2, b = _uniforms(F.xxhash64(term, F.lit(2 * slot)))
    u3, u4, _ = _uniforms(F.xxhash64(term, F.lit(2 * slot + 1)))
    r = -F.log(u1 * u2)
    t = F.floor(log_weight / r + b)
    log_a = F.log(-F.log(u3 * u4)) - r * (t - b + 1)
    # Upper half: ln a in steps of 2**-20; lower half: the sample's own hash.
    return F.shiftleft((log_a * (1 << 20)).cast("long"), 32).bitwiseOR(F.xxhash64(term, t).bitwiseAND(F.lit(0xFFFFFFFF)))


def weighted_terms(text: Column) -> Column:
    """``term, n`` for each distinct word of a text: its hash, whose lowest bits are the word's length, and how often it occurs."""
    words = F.filter(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\s+"), lambda word: word != "")
    terms = F.array_sort(F.transform(words, lambda word: F.xxhash64(word).bitwiseAND(F.lit(~LONGEST))
                                     .bitwiseOR(F.least(F.char_length(word), F.lit(LONGEST)).cast("long"))))

    def runs(terms: Column) -> Column:
        """Places where a run of equal terms ends."""
        return F.filter(F.transform(terms, lambda term, i: F.when(~term.eqNullSafe(F.get(terms, i + 1)), i + 1)), lambda end: end.isNotNull())

    def counted(terms: Column, ends: Column) -> Column:
        return F.transform(ends, lambda end, i: F.struct(F.get(terms, end - 1).alias("term"), (end - F.when(i > 0, F.get(ends, i - 1)).otherwise(F.lit(0))).alias("n")))

    return _once(terms, lambda terms: _once(runs(terms), lambda ends: counted(terms, ends)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often it is used for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def fingerprints(rows: DataFrame, keys: list[str], texts: list[str], slots: int = SLOTS) -> DataFrame:
    """``keys`` and, under each name in ``texts``, the fingerprint of that text column: an array of ``slots`` samples.

    ``keys`` name a row. Terms are split at white space. Null texts and those
    without terms have samples of 0 only.
    """
    version = F.explode(F.array(*[F.struct(F.lit(i).alias("version"), weighted_terms(F.col(text)).alias("terms")) for i, text in enumerate(texts)]))
    terms = (rows.select(*keys, version.alias("v")).select(*keys, "v.version", F.explode_outer("v.terms").alias("t"))
                 .select(*keys, "version", "t.term", F.log((F.col("t.n") * F.col("t.term").bitwiseAND(F.lit(LONGEST))).cast("double")).alias("log_weight")))
    drawn = terms.groupBy(*keys, "version").agg(F.count("term").alias("terms"), *[F.min(_sample(F.col("term"), F.col("log_weight"), k)).alias(f"s{k}") for k in range(slots)])
    samples = F.array(*[F.when(F.col("terms") > 0, F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.lit(0)) for k in range(slots)])
    drawn = drawn.select(*keys, "version", samples.alias("samples"))
    if len(texts) == 1:
        return drawn.select(*keys, F.col("samples").alias(texts[0]))
    return drawn.groupBy(*keys).agg(*[F.max(F.when(F.col("version") == i, F.col("samples"))).alias(text) for i, text in enumerate(texts)])


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree: the estimated generalised Jaccard similarity."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / F.size(a)


def fingerprint_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, 8 for each slot."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 8, "0")), ""))
