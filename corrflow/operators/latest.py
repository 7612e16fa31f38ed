"""Fold a changelog to its latest record per key.

The winner of each key is picked with ``max_by`` over an ordering struct.
It is an ordinary hash aggregate with a map-side partial step, so a key with
millions of updates is reduced inside each task before the shuffle and a hot
key never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str], keep_nulls_keys: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (later columns break ties).

    Rows with a null key are dropped unless ``keep_nulls_keys``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if not keep_nulls_keys:
        for k in keys:
            df = df.filter(F.col(k).isNotNull())
    payload = [c for c in df.columns if c not in keys]
    winner = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col("_w")[c].alias(c) for c in payload])
