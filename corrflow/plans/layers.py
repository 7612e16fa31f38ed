"""The decoded layer: decode the raw logs once, then run every report from typed tables.

Each report in this library accepts either raw logs or these decoded tables.
On large inputs, decoding once and partitioning by day means the JSON is
parsed a single time, reports read only the typed columns they need, and day
filters prune whole partitions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrflow.plans.decode import (ON_ERROR_QUARANTINE, quarantine_rows, rate_changelog, valid_replies,
                                   valid_requests)
from corrflow.schemas import TAG_RATE, TAG_REPLY, TAG_REQUEST

TABLES = ("requests", "replies", "rate_changelog")


def write_decoded(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame, out_dir: str,
                  on_error: str = ON_ERROR_QUARANTINE) -> None:
    """Write decoded requests and replies (partitioned by day), the rate changelog and the quarantine.

    ``out_dir`` must not hold these tables yet; existing data is never replaced.
    """
    day = F.to_date("ts").alias("day")
    (valid_requests(request_log, on_error).withColumn("day", day)
        .write.mode("errorifexists").partitionBy("day").parquet(os.path.join(out_dir, "requests")))
    (valid_replies(reply_log, on_error).withColumn("day", day)
        .write.mode("errorifexists").partitionBy("day").parquet(os.path.join(out_dir, "replies")))
    rate_changelog(rate_log, on_error).write.mode("errorifexists").parquet(os.path.join(out_dir, "rate_changelog"))
    if on_error == ON_ERROR_QUARANTINE:
        rejected = (quarantine_rows(request_log, TAG_REQUEST).unionByName(quarantine_rows(reply_log, TAG_REPLY))
                    .unionByName(quarantine_rows(rate_log, TAG_RATE))
                    .withColumn("day", F.to_date("timestamp")))
        rejected.write.mode("errorifexists").partitionBy("topic", "day").parquet(os.path.join(out_dir, "quarantine"))


def read_decoded(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The decoded tables by name: requests, replies and rate_changelog (the day column dropped)."""
    return {name: spark.read.parquet(os.path.join(out_dir, name)).drop("day") for name in TABLES}
