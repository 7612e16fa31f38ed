"""Cross-cutting service reports: identity groups, daily reconciliation, rate timing and wire export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.functions import wire as W
from corrflow.operators.asof import asof_left_join
from corrflow.operators.components import connected_components
from corrflow.operators.lookup import lookup_left_join
from corrflow.plans.decode import inspect_log, quarantine_rows, rate_changelog, valid_replies, valid_requests
from corrflow.plans.profiles import DEFAULT_SEGMENT, pair_requests, profiles_from
from corrflow.plans.rates import current_rates, current_rates_from_changelog, rate_message
from corrflow.schemas import PROFILE_KEY, RECORD_ID, TAG_RATE, TAG_REPLY, TAG_REQUEST
from corrflow.session import checkpoint_root


def application_identity_groups(request_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Request ids, application sequences and numbers linked into groups by connected components.

    A sequence or number links request ids only if several share it. The
    components are worked out over those ids alone; every other node follows
    the least id it was seen with.
    """
    checkpoint_root(request_log.sparkSession)

    def seen(records: DataFrame, value: Column) -> DataFrame:
        return records.select(F.concat(F.lit("k:"), F.col("request_key")).alias("key"), value.alias("value"))
    pairs = (seen(valid_requests(request_log), F.concat(F.lit("s:"), F.lower("app_sequence")))
             .unionByName(seen(valid_replies(reply_log), F.concat(F.lit("n:"), F.col("app_number").cast("string"))))
             .distinct().checkpoint())
    values = pairs.filter(F.col("value").isNotNull()).groupBy("value").agg(F.min("key").alias("first"), F.max("key").alias("_last"))
    shared = values.filter(F.col("first") != F.col("_last")).select("value", "first")
    links = pairs.join(shared, "value").filter(F.col("key") != F.col("first")).select(F.col("key").alias("src"), F.col("first").alias("dst"))
    linked = connected_components(links).withColumnRenamed("node", "first")
    # "k:" sorts before "n:" and "s:", so a group with a request id is named by its least id.
    nodes = (pairs.filter(F.col("key").isNotNull()).select(F.col("key").alias("node"), F.col("key").alias("first")).distinct()
             .unionByName(values.select(F.col("value").alias("node"), F.coalesce("first", "value").alias("first"))))
    groups = nodes.join(linked, "first", "left").select("node", F.coalesce("component", "first").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("node", "group_id", "group_size")


def daily_reconciliation(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame) -> DataFrame:
    """Per request day: accepted, reservations, profiles (matched and not) and quarantined records."""
    requests = valid_requests(request_log)
    accepted = requests.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("accepted"))
    pairs = pair_requests(requests, valid_replies(reply_log))
    profiles = (pairs.groupBy(F.to_date("request_ts").alias("day"))
                     .agg(F.count(F.lit(1)).alias("profiles"), F.count_if("matched").alias("matched_profiles")))
    quarantined = (quarantine_rows(request_log, TAG_REQUEST)
                   .groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("quarantined")))
    days = accepted.join(profiles, "day", "full").join(quarantined, "day", "full")
    zero = F.lit(0).cast("bigint")
    return days.select(
        "day", F.coalesce("accepted", zero).alias("accepted"), F.coalesce("accepted", zero).alias("reservations"),
        F.coalesce("profiles", zero).alias("profiles"), F.coalesce("matched_profiles", zero).alias("matched_profiles"),
        (F.coalesce("profiles", zero) - F.coalesce("matched_profiles", zero)).alias("unmatched_profiles"),
        F.coalesce("quarantined", zero).alias("quarantined"))


def asof_rates(pairs: DataFrame, rate_log: DataFrame, segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """Profile rows with the rate ``segment`` had at the request's own time (null for a delete or none)."""
    versions = (rate_changelog(rate_log).filter(F.col("segment_key") == segment)
                .select("segment_key", "ts", "offset", "partition", F.col("is_delete").alias("_v_delete"),
                        F.col("rate").alias("_v_rate")))
    priced = asof_left_join(pairs, versions, F.lit(segment), "request_ts", "segment_key", "ts",
                            ["ts", "offset", "partition"], ["_v_delete", "_v_rate"])
    return (priced.withColumn("asof_rate", F.when(~F.col("_v_delete"), F.col("_v_rate")))
                  .drop("_v_delete", "_v_rate"))


def asof_rate_profiles(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame) -> DataFrame:
    """Each profile row priced with segment 1's rate at the request's time."""
    pairs = pair_requests(valid_requests(request_log), valid_replies(reply_log))
    return asof_rates(pairs, rate_log).select(*PROFILE_KEY, "request_ts", "asof_rate")


def rate_drift_profiles(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame) -> DataFrame:
    """Profile rows whose current rate differs from the rate current at the request's time."""
    requests, replies = valid_requests(request_log), valid_replies(reply_log)
    profiles = profiles_from(requests, replies, current_rates(rate_log))
    with_asof = asof_rates(profiles, rate_log)
    return (with_asof.filter(~F.col("rate").eqNullSafe(F.col("asof_rate")))
                     .select(*PROFILE_KEY, "request_key", "request_ts", F.col("rate").alias("current_rate"),
                             "asof_rate"))


def expired_rate_usage(request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame,
                       segment: int = DEFAULT_SEGMENT) -> DataFrame:
    """Profile rows priced with a rate entry whose validity dates do not cover the request's date."""
    pairs = pair_requests(valid_requests(request_log), valid_replies(reply_log))
    entry = (current_rates_from_changelog(rate_changelog(rate_log).filter(F.col("segment_key").isNotNull()))
             .filter(F.col("segment_key") == segment)
             .select(F.col("segment_key").alias("_seg"), "rate", "start_date", "end_date"))
    joined = lookup_left_join(pairs.withColumn("_probe_seg", F.lit(segment)), entry,
                              F.col("_probe_seg") == F.col("_seg"), known_max_rows=1)
    request_date = F.to_date("request_ts")
    expired = (F.col("_seg").isNotNull()
               & (F.coalesce(F.col("start_date") > request_date, F.lit(False))
                  | F.coalesce(F.col("end_date") < request_date, F.lit(False))))
    return joined.filter(expired).select(*PROFILE_KEY, request_date.alias("request_date"), "rate", "start_date",
                                         "end_date")


def encode_tagged_log(log: DataFrame, tag: str) -> DataFrame:
    """Accepted records of a log written back in the service's compact tagged-JSON form; deletes keep a null value."""
    if tag in (TAG_REQUEST, TAG_REPLY):
        inspected = inspect_log(log, tag)
        # The whole nested message, so that an object that is null stays one.
        message = F.when(~W.is_json_null("_v"), W.message_struct("_v", tag))
        typed = inspected.select("topic", "partition", "offset", "reason", message.alias("_m")).dropDuplicates(RECORD_ID)
        return typed.filter(F.col("reason").isNull()).select("topic", "partition", "offset", F.lit(tag).alias("tag"),
                                                             W.encode_message(tag, F.col("_m")).alias("value"))
    if tag == TAG_RATE:
        rates = rate_message(rate_changelog(log))
        value = F.when(~F.col("is_delete"), W.encode_message(TAG_RATE, F.col("_msg")))
        return rates.select("topic", "partition", "offset", F.lit(TAG_RATE).alias("tag"), value.alias("value"))
    raise ValueError(f"no encoder for tag {tag!r}")


def without_unknown_fields(log: DataFrame, tag: str) -> DataFrame:
    """Records rejected for unknown fields, as a log whose values lack those fields; ``removed`` lists their paths."""
    checkpoint_root(log.sparkSession)
    v = F.col("_v")
    paths = F.array_sort(F.array_distinct(W.unknown_field_paths(v, tag)))
    return (quarantine_rows(log, tag).filter(F.col("reason") == "unknown_field").withColumn("_v", W.parse_json_value("value"))
            .select("key", F.encode(W.known_fields_json(v, tag), "UTF-8").alias("value"), "topic", "partition", "offset", "timestamp",
                    paths.alias("removed"))
            .checkpoint())


def repair_quarantined(log: DataFrame, tag: str) -> tuple[DataFrame, DataFrame]:
    """Quarantined messages made valid by removing unknown fields, and those that still fail with their remaining reason."""
    trimmed = without_unknown_fields(log, tag)
    encoded = encode_tagged_log(trimmed, tag).select(*RECORD_ID, "value")
    repaired = (trimmed.drop("value").join(encoded, RECORD_ID)
                       .select("topic", "partition", "offset", "key", "value", "timestamp", "removed"))
    return repaired, quarantine_rows(trimmed, tag)
