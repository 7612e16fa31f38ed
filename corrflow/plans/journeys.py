"""An applicant's attempts, sent again or under new request ids, until an application number arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corrflow.operators.interval_join import interval_left_join
from corrflow.plans.decode import valid_replies, valid_requests
from corrflow.plans.profiles import DEFAULT_WINDOW_MS, reply_side
from corrflow.plans.requests import phone_key


def application_journeys(request_log: DataFrame, reply_log: DataFrame, gap_minutes: int = 30,
                         window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Requests of one phone number, joined into a journey while each follows within ``gap_minutes`` of the one before.

    Requests without a phone number are left out. Requests of a number that
    fall into one slot of ``gap_minutes`` always belong together, so only one
    row for each slot is put in order, however many requests a number sends.
    """
    if gap_minutes <= 0:
        raise ValueError("gap_minutes must be positive")
    gap_us = gap_minutes * 60_000_000
    attempts = (valid_requests(request_log).withColumn("phone_key", phone_key(F.col("phone_number"))).filter(F.length("phone_key") > 0)
                .groupBy("phone_key", "request_key", F.col("ts").alias("request_ts")).agg(F.count("*").alias("_requests")))
    answers = (reply_side(valid_replies(reply_log)).groupBy("reply_key", "reply_ts")
               .agg(F.max(F.col("app_number").isNotNull()).alias("_has_number")))
    paired = interval_left_join(attempts, answers, "request_key", "reply_key", "request_ts", "reply_ts", window_ms)
    slot = F.floor(F.unix_micros("request_ts") / gap_us).alias("_slot")
    moments = (paired.groupBy("phone_key", "request_key", "request_ts")
                     .agg(F.first("_requests").alias("_requests"), F.max("matched").alias("_answered"),
                          F.min(F.when(F.col("_has_number"), F.col("reply_ts"))).alias("_number_at"))
                     .groupBy("phone_key", slot, "request_key")
                     .agg(F.min("request_ts").alias("_first"), F.max("request_ts").alias("_last"), F.sum("_requests").alias("_requests"),
                          F.sum(F.when(F.col("_answered"), F.col("_requests")).otherwise(0)).alias("_answered"),
                          F.min("_number_at").alias("_number_at")))
    slots = moments.groupBy("phone_key", "_slot").agg(F.min("_first").alias("_begin"), F.max("_last").alias("_end"))
    in_order = Window.partitionBy("phone_key").orderBy("_slot")
    pause = F.unix_micros("_begin") - F.unix_micros(F.lag("_end").over(in_order))
    started = (slots.withColumn("_opens", F.when(pause.isNull() | (pause > gap_us), F.col("_begin")))
                    .select("phone_key", "_slot", F.last("_opens", True).over(in_order).alias("started_at")))
    return (moments.join(started, ["phone_key", "_slot"]).groupBy("phone_key", "started_at")
                   .agg(F.max("_last").alias("ended_at"), F.sum("_requests").alias("requests"), F.count_distinct("request_key").alias("request_ids"),
                        F.sum("_answered").alias("answered"), F.min("_number_at").alias("first_number_at")))
