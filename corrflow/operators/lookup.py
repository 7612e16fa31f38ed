"""Left lookup join against a small current table, broadcast only behind a size check.

A lookup table (current rate per segment) normally has a few hundred rows,
but nothing in the data bounds it. ``lookup_left_join`` therefore measures
the table before deciding: up to ``broadcast_rows`` rows it is broadcast
and the probe side is never shuffled; above that the join falls back to a
shuffle join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000


def lookup_left_join(probe: DataFrame, table: DataFrame, condition: Column,
                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS, known_max_rows: int | None = None) -> DataFrame:
    """``probe LEFT JOIN table ON condition``; every probe row kept.

    ``known_max_rows`` states a bound that holds by construction (for example
    one row per key after a fold, filtered to one key); otherwise the table is
    counted first.
    """
    rows = known_max_rows if known_max_rows is not None else table.count()
    side = F.broadcast(table) if rows <= broadcast_rows else table
    return probe.join(side, condition, "left")
