"""How many records wait to be read, from the logs and the times at which a consumer read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corrflow.plans.corrections import first_read
from corrflow.sources.logs import distinct_records

DAY_US = 86_400_000_000
BLOCK_US = 3_600_000_000
# Producers stamp -1 ms on records that carry no time.
NO_TIME_US = -1000


def backlog_peaks(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Each topic's greatest number of waiting records per UTC day, when it was first reached, and the records that waited.

    A record waits from its timestamp until it is first read. One that waits
    past midnight counts in every day it touches. Records that were never read,
    or no later than their timestamp, are left out. Running totals are made
    within an hour and carried from hour to hour, so no task orders a whole topic.
    """
    records = distinct_records(log.select("topic", "partition", "offset", "timestamp")).join(first_read(arrivals), ["partition", "offset"])
    waits = (records.select("topic", F.unix_micros("timestamp").alias("_from"), F.unix_micros("first_read").alias("_until"))
                    .filter((F.col("_until") > F.col("_from")) & (F.col("_from") != NO_TIME_US)))
    by_day = waits.withColumn("_day", F.explode(F.sequence(F.floor(F.col("_from") / DAY_US), F.floor((F.col("_until") - 1) / DAY_US))))
    midnight = F.col("_day") * DAY_US
    ends_today = F.when(F.col("_until") < midnight + DAY_US, F.col("_until"))
    steps = F.array(F.struct(F.greatest("_from", midnight).alias("at"), F.lit(1).alias("step")),
                    F.struct(ends_today.alias("at"), F.lit(-1).alias("step")))
    moments = (by_day.select("topic", "_day", F.explode(steps).alias("_s")).filter(F.col("_s.at").isNotNull())
                     .groupBy("topic", "_day", F.col("_s.at").alias("_at"))
                     .agg(F.sum("_s.step").alias("_change"), F.count_if(F.col("_s.step") > 0).alias("_started"))
                     .withColumn("_block", F.floor(F.col("_at") / BLOCK_US)))
    blocks = moments.groupBy("topic", "_day", "_block").agg(F.sum("_change").alias("_block_change"))
    earlier = Window.partitionBy("topic", "_day").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("topic", "_day", "_block", F.coalesce(F.sum("_block_change").over(earlier), F.lit(0)).alias("_carry"))
    inside = Window.partitionBy("topic", "_day", "_block").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.withColumn("_level", F.sum("_change").over(inside)).join(carried, ["topic", "_day", "_block"])
    peak = F.min(F.struct((-F.col("_level") - F.col("_carry")).alias("level"), F.col("_at").alias("at")))
    return (levels.groupBy("topic", "_day").agg(peak.alias("_peak"), F.sum("_started").alias("waited"))
                  .select("topic", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"), (-F.col("_peak.level")).alias("peak_backlog"),
                          F.timestamp_micros("_peak.at").alias("peak_at"), "waited"))
