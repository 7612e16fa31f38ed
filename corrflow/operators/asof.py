"""As-of join: for each probe row, the latest version of its key at the probe's time.

Versions of a key become validity intervals ``[from, to)`` with a window
function over the version table (small per key, one partition per key is
fine there). The probe side is never grouped by key, since a constant key
would put every probe row in one task. Bounded intervals are copied into each
day bucket they overlap and joined on ``(key, bucket)``; the open interval
of each key's last version is joined on the key alone. Both version tables
are broadcast when their measured size allows, so the probe side is not
shuffled at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corrflow.operators.lookup import DEFAULT_BROADCAST_ROWS

DAY_MS = 86_400_000


def version_intervals(versions: DataFrame, key: str, time_col: str, order: list[str]) -> DataFrame:
    """Add ``_from_ms`` / ``_to_ms``: each version is current from its time until the next one's."""
    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in order])
    return (versions.withColumn("_from_ms", F.unix_millis(F.col(time_col)))
                    .withColumn("_to_ms", F.lead("_from_ms").over(w)))


def asof_left_join(probe: DataFrame, versions: DataFrame, probe_key: Column, probe_time: str,
                   version_key: str, version_time: str, order: list[str], payload: list[str],
                   bucket_ms: int = DAY_MS, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Probe rows with the ``payload`` of the version current at ``probe_time`` (nulls when none).

    ``order`` sorts versions of one key (time first); the greatest version
    whose time is at or before the probe time wins.
    """
    iv = version_intervals(versions.select(version_key, version_time, *[c for c in order if c != version_time],
                                           *[c for c in payload if c not in order and c != version_time]),
                           version_key, version_time, order)
    iv = iv.select(F.col(version_key).alias("_vkey"), "_from_ms", "_to_ms",
                   *[F.col(c).alias(f"_p_{c}") for c in payload])
    bounded = (iv.filter(F.col("_to_ms").isNotNull() & (F.col("_to_ms") > F.col("_from_ms")))
                 .withColumn("_vbucket", F.explode(F.sequence(F.floor(F.col("_from_ms") / bucket_ms),
                                                              F.floor((F.col("_to_ms") - 1) / bucket_ms)))))
    tail = iv.filter(F.col("_to_ms").isNull())

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if df.count() <= broadcast_rows else df

    p = (probe.withColumn("_pkey", probe_key)
              .withColumn("_pms", F.unix_millis(F.col(probe_time)))
              .withColumn("_pbucket", F.floor(F.col("_pms") / bucket_ms)))
    b = maybe_broadcast(bounded).alias("b")
    t = maybe_broadcast(tail).alias("t")
    joined = (p.join(b, (F.col("_pkey") == F.col("b._vkey")) & (F.col("_pbucket") == F.col("b._vbucket"))
                     & (F.col("b._from_ms") <= F.col("_pms")) & (F.col("_pms") < F.col("b._to_ms")), "left")
               .join(t, (F.col("_pkey") == F.col("t._vkey")) & (F.col("t._from_ms") <= F.col("_pms")), "left"))
    picked = [F.when(F.col("b._vkey").isNotNull(), F.col(f"b._p_{c}")).otherwise(F.col(f"t._p_{c}")).alias(c)
              for c in payload]
    return joined.select(*[F.col(c) for c in probe.columns], *picked)
