"""The credit-profile service as DataFrame jobs.

For each accepted request the service asks for an application number (one
reservation message per request), pairs the request with every reply of the
same key that arrives within the join window (or with nothing), prices the
resulting profile with the current rate of the customer segment and emits it.

The same functions serve batch runs over whole logs and each micro-batch of
the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.functions import keys as K
from corrflow.functions import wire as W
from corrflow.operators.interval_join import interval_anti_join, interval_left_join
from corrflow.operators.lookup import lookup_left_join
from corrflow.plans.decode import ON_ERROR_QUARANTINE, valid_replies, valid_requests
from corrflow.plans.rates import current_rates
from corrflow.schemas import (PARAMETERS_TYPE, PROFILE_COLUMNS, RECORD_ID, STATUS_SUCCESS, TAG_PROFILE, TAG_RESERVATION,
                              TOPIC_PROFILES, TOPIC_RESERVATIONS)

DEFAULT_WINDOW_MS = 3000
DEFAULT_SEGMENT = 1
# Constant profile fields the service fills in.
RAW_ID = "rawID"
STATE_CODE = "code"

PAIR_COLUMNS = ["request_key", "request_partition", "request_offset", "request_ts",
                "reply_partition", "reply_offset", "reply_ts", "matched", "app_number", "delay_ms"]


def request_side(requests: DataFrame, *extra: str) -> DataFrame:
    """Keyed requests in join form; null keys take no part in pairing."""
    return (requests.filter(F.col("request_key").isNotNull())
                    .select("request_key", F.col("partition").alias("request_partition"),
                            F.col("offset").alias("request_offset"), F.col("ts").alias("request_ts"), *extra))


def reply_side(replies: DataFrame, *extra: str) -> DataFrame:
    """Keyed replies in join form."""
    return (replies.filter(F.col("request_key").isNotNull())
                   .select(F.col("request_key").alias("reply_key"), F.col("partition").alias("reply_partition"),
                           F.col("offset").alias("reply_offset"), F.col("ts").alias("reply_ts"), "app_number", *extra))


def pair_requests(requests: DataFrame, replies: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """Left interval join of decoded requests and replies on the lower-case key."""
    pairs = interval_left_join(request_side(requests, *extra), reply_side(replies), "request_key", "reply_key",
                               "request_ts", "reply_ts", window_ms, delay_col="delay_ms")
    return pairs.select(*PAIR_COLUMNS, *extra)


def correlate_replies(request_log: DataFrame, reply_log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                      on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Every valid keyed request with each reply of its key within the window; unanswered ones once."""
    return pair_requests(valid_requests(request_log, on_error), valid_replies(reply_log, on_error), window_ms)


def build_profiles(pairs: DataFrame, clock: Column | None = None) -> DataFrame:
    """Profile fields from a request/reply pair: status, time stamp, number and the service's constants."""
    now = F.unix_millis(clock if clock is not None else F.current_timestamp())
    return pairs.select(
        "request_key", "request_partition", "request_offset", "request_ts",
        "reply_partition", "reply_offset", "reply_ts", "matched", "app_number",
        F.lit(STATUS_SUCCESS).alias("status"), now.alias("actual_timestamp"),
        F.lit(RAW_ID).alias("raw_id"), F.lit(STATE_CODE).alias("state_code"),
        F.col("given_name").alias("state_name"), F.lit(True).alias("is_final"),
        F.lit(None).cast(PARAMETERS_TYPE).alias("parameters"))


def lookup_rates(profiles: DataFrame, rates: DataFrame, segment: int | Column | None = DEFAULT_SEGMENT) -> DataFrame:
    """Attach the current rate of ``segment`` to every profile row (null when there is none).

    A constant segment selects at most one rate row, which is broadcast with
    a bound that holds by construction. A segment column is looked up with a
    size-checked join. Validity dates are ignored, as the service does.
    """
    table = rates.select(F.col("segment_key").alias("_segment_key"), F.col("rate").alias("_rate"))
    if segment is None or isinstance(segment, int):
        seg = F.lit(segment).cast("int")
        table = table.filter(F.col("_segment_key") == seg) if segment is not None else table.limit(0)
        with_seg = profiles.withColumn("segment_code_id", seg)
        joined = lookup_left_join(with_seg, table, F.col("segment_code_id") == F.col("_segment_key"),
                                  known_max_rows=1)
    else:
        with_seg = profiles.withColumn("segment_code_id", segment.cast("int"))
        joined = lookup_left_join(with_seg, table, F.col("segment_code_id") == F.col("_segment_key"))
    return joined.withColumn("rate", F.col("_rate")).drop("_segment_key", "_rate")


def apply_rate(priced: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp the time again after pricing and order the columns as a profile row."""
    now = F.unix_millis(clock if clock is not None else F.current_timestamp())
    return priced.withColumn("actual_timestamp", now).select(*PROFILE_COLUMNS)


def profiles_from(requests: DataFrame, replies: DataFrame, rates: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                  segment: int | Column | None = DEFAULT_SEGMENT, clock: Column | None = None) -> DataFrame:
    """Pair, build, price and stamp: decoded inputs to credit profile rows."""
    return price_pairs(pair_requests(requests, replies, window_ms, extra=("given_name",)), rates, segment, clock)


def price_pairs(pairs: DataFrame, rates: DataFrame, segment: int | Column | None = DEFAULT_SEGMENT, clock: Column | None = None) -> DataFrame:
    """Build, price and stamp: request/reply pairs to credit profile rows."""
    return apply_rate(lookup_rates(build_profiles(pairs, clock), rates, segment), clock)


def credit_profiles(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame,
                    window_ms: int = DEFAULT_WINDOW_MS, segment: int | Column | None = DEFAULT_SEGMENT,
                    clock: Column | None = None, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """One credit profile per request/reply pair or timed-out request, priced with the current rate."""
    return profiles_from(valid_requests(request_log, on_error), valid_replies(reply_log, on_error),
                         current_rates(rate_log, on_error), window_ms, segment, clock)


def wallclock_profiles(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame,
                       window_ms: int = DEFAULT_WINDOW_MS, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Credit profiles with requests and replies timed by their arrival at a live consumer.

    The service stamps each record with the consumer's clock on arrival. For
    a log consumed as it is written, that clock reads the latest record time
    already delivered in the record's partition, so late records pair by the
    time they arrived rather than the time they were produced. The arrival
    times are derived from the logs (see ``stamp_arrival_time``), which keeps
    the result repeatable.
    """
    from corrflow.plans.log_health import stamp_arrival_time

    def timed(records: DataFrame, log: DataFrame) -> DataFrame:
        # Rejected records move the clock too, so it runs over the whole log, but over ids and times alone.
        arrived = stamp_arrival_time(log.select(*RECORD_ID, "timestamp"))
        return records.join(arrived, RECORD_ID).withColumn("ts", F.col("timestamp")).drop("timestamp")

    return credit_profiles(timed(valid_requests(request_log, on_error), request_log), timed(valid_replies(reply_log, on_error), reply_log),
                           rate_log, window_ms, on_error=on_error)


def lookup_rates_rows(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame,
                      segment: int | Column | None = DEFAULT_SEGMENT) -> DataFrame:
    """The rate each unpriced profile row gets from the current rate table."""
    pairs = correlate_replies(request_log, reply_log)
    priced = lookup_rates(pairs, current_rates(rate_log), segment)
    return priced.select("request_partition", "request_offset", "reply_partition", "reply_offset",
                         "segment_code_id", "rate")


def request_timeouts(request_log: DataFrame, reply_log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Valid keyed requests with no reply of their key within the window."""
    return interval_anti_join(request_side(valid_requests(request_log)), reply_side(valid_replies(reply_log)),
                              "request_key", "reply_key", "request_ts", "reply_ts", window_ms)


def reservations(requests: DataFrame) -> DataFrame:
    """One empty reservation message per accepted request record, under its key (null keys included)."""
    return requests.select(
        F.col("partition").alias("request_partition"), F.col("offset").alias("request_offset"),
        K.encode_text_key("request_key").alias("key"),
        W.encode_message(TAG_RESERVATION, None).alias("value"),
        F.lit(TOPIC_RESERVATIONS).alias("topic"), F.col("ts").alias("timestamp"))


def reserve_app_numbers(request_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Reservation messages for every accepted request record."""
    return reservations(valid_requests(request_log, on_error))


def audit_rows(requests: DataFrame, pairs: DataFrame) -> DataFrame:
    """The three audit stages: accepted and transformed per request (surname), processed per profile (name)."""
    per_request = requests.select(
        F.explode(F.array(F.lit("accepted"), F.lit("transformed"))).alias("stage"), "request_key",
        F.col("partition").alias("request_partition"), F.col("offset").alias("request_offset"),
        F.lit(None).cast("int").alias("reply_partition"), F.lit(None).cast("bigint").alias("reply_offset"),
        F.col("surname").alias("logged_name"))
    processed = pairs.select(
        F.lit("processed").alias("stage"), "request_key", "request_partition", "request_offset",
        "reply_partition", "reply_offset", F.col("given_name").alias("logged_name"))
    return per_request.unionByName(processed)


def audit_trail(request_log: DataFrame, reply_log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS,
                on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Audit rows of a run, as the service logs them."""
    requests = valid_requests(request_log, on_error)
    pairs = pair_requests(requests, valid_replies(reply_log, on_error), window_ms, extra=("given_name",))
    return audit_rows(requests, pairs)


def profile_value() -> Column:
    """The tagged JSON of a profile, from the columns of a profile row."""
    return W.encode_message(TAG_PROFILE, F.struct(
        F.col("status").alias("status"),
        F.col("actual_timestamp").alias("actualTimestamp"),
        F.struct(F.col("app_number").alias("appNumber"), F.col("segment_code_id").alias("segmentCodeId"),
                 F.col("rate").alias("rate"), F.col("raw_id").alias("rawId"),
                 F.struct(F.col("state_code").alias("code"), F.col("state_name").alias("name"),
                          F.col("is_final").alias("isFinal"), F.col("parameters").alias("parameters")
                          ).alias("state")).alias("data")))


def profile_message(profiles: DataFrame, *more: str) -> DataFrame:
    """Profiles with their messages: under the lower-case request key, at the later time of request and reply, as tagged JSON."""
    return profiles.select(K.encode_text_key("request_key").alias("key"), profile_value().alias("value"),
                           F.lit(TOPIC_PROFILES).alias("topic"), F.greatest("request_ts", "reply_ts").alias("timestamp"), *PROFILE_COLUMNS, *more)


def backfill_profiles(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame, from_ts, to_ts,
                      window_ms: int = DEFAULT_WINDOW_MS, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Profiles of the requests with time in ``[from_ts, to_ts)``, using replies from around the range.

    The time filters apply to the raw logs, so the Parquet scan skips row
    groups outside the range; replies are read ``window_ms`` beyond it.
    """
    lo, hi = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    margin = F.make_interval(secs=F.lit(window_ms / 1000.0))
    requests = request_log.filter((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
    replies = reply_log.filter((F.col("timestamp") >= lo - margin) & (F.col("timestamp") <= hi + margin))
    return credit_profiles(requests, replies, rate_log, window_ms, on_error=on_error)


def current_profile_per_key(profiles: DataFrame) -> DataFrame:
    """Latest profile per request key with the number of profiles of the key.

    The latest request wins; among its rows a matched row with the latest
    reply beats the unmatched one. One partial aggregate, so a hot key is
    reduced inside each task before the shuffle.
    """
    order = ["request_ts", "request_partition", "request_offset", "matched",
             "reply_ts", "reply_partition", "reply_offset"]
    counted = (profiles.groupBy("request_key")
               .agg(F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS]),
                             F.struct(*[F.col(c) for c in order])).alias("_w"),
                    F.count(F.lit(1)).alias("profile_count")))
    return counted.select(*[F.col("_w")[c].alias(c) for c in PROFILE_COLUMNS], "profile_count")


