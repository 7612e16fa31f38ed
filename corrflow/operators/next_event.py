"""The events of a key next to a point in time, for keys with any number of rows.

Probes and events of a key are put in order together, inside time buckets, so
work grows with the rows and not with their pairs. Across buckets only one row
for each bucket is ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 600_000


def events_around(probes: DataFrame, events: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Each probe with ``before``, the last event time at or before its own, and ``after``, the first later event.

    ``probes`` has ``key``, ``at`` (milliseconds) and the struct ``probe``;
    ``events`` has ``key``, ``at`` and the struct ``event``, whose order
    decides between events of one time. Keys are not null. Returns ``probe``,
    ``before`` and ``after``, null where there is none.
    """
    rows = (probes.select("key", "at", "probe", F.lit(None).cast(events.schema["event"].dataType).alias("event"))
                  .unionByName(events.select("key", "at", F.lit(None).cast(probes.schema["probe"].dataType).alias("probe"), "event"))
                  .withColumn("_bucket", F.floor(F.col("at") / bucket_ms)))
    is_probe, is_event = F.col("probe").isNotNull(), F.col("event").isNotNull()
    inside, so_far = Window.partitionBy("key", "_bucket"), (Window.unboundedPreceding, Window.currentRow)
    forward = inside.orderBy("at", is_probe).rowsBetween(*so_far)
    backward = inside.orderBy(F.desc("at"), is_probe.desc(), F.desc("event")).rowsBetween(*so_far)
    placed = rows.withColumns({"_before": F.last(F.when(is_event, F.col("at")), True).over(forward),
                               "_after": F.last("event", True).over(backward)}).filter(is_probe)
    buckets = rows.groupBy("key", "_bucket").agg(F.max(F.when(is_event, F.col("at"))).alias("_last"),
                                                 F.min(F.when(is_event, F.struct("at", "event"))).alias("_first"))
    earlier = (Window.unboundedPreceding, -1)
    carried = buckets.select(
        "key", "_bucket",
        F.last("_last", True).over(Window.partitionBy("key").orderBy("_bucket").rowsBetween(*earlier)).alias("_carry_before"),
        F.last("_first", True).over(Window.partitionBy("key").orderBy(F.desc("_bucket")).rowsBetween(*earlier))["event"].alias("_carry_after"))
    return (placed.join(carried, ["key", "_bucket"])
                  .select("probe", F.coalesce("_before", "_carry_before").alias("before"), F.coalesce("_after", "_carry_after").alias("after")))
