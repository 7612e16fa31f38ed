"""The service's output topics read back: reservations and credit profiles as typed rows, and written again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.functions import keys as K
from corrflow.functions import wire as W
from corrflow.plans.decode import ON_ERROR_QUARANTINE, enforce
from corrflow.plans.profiles import profile_value
from corrflow.schemas import LOG_COLUMNS, RECORD_ID, STATUS_ERROR, STATUS_SUCCESS, TAG_PROFILE, TAG_RESERVATION

OUTPUT_TAGS = (TAG_RESERVATION, TAG_PROFILE)


def _inspect(messages: DataFrame) -> DataFrame:
    """Messages with their parsed value ``_v``, their ``tag`` and the first reject reason under that tag's schema."""
    v = F.col("_v")
    parsed = W.with_json_value(messages.select(*LOG_COLUMNS)).withColumn("tag", W.message_tag(v))
    reason = F.lit(None).cast("string")
    for tag in OUTPUT_TAGS:
        # A message is checked under one schema: its own, or that of profiles if its tag is of neither.
        own = F.coalesce(F.col("tag") == TAG_RESERVATION, F.lit(False))
        parsed = W.with_reject_reason(parsed, tag, K.uuid_key_ok("key"), null_value_rejected=True, name=f"_{tag}",
                                      needed=own if tag == TAG_RESERVATION else ~own)
        reason = F.when(F.col("tag") == tag, F.col(f"_{tag}")).otherwise(reason)
    status = F.try_variant_get(v, "$.status", "string")
    bad_status = (F.col("tag") == TAG_PROFILE) & ~status.isin(STATUS_SUCCESS, STATUS_ERROR)
    # A message of neither tag fails under any of them.
    other = F.when(F.coalesce(F.col("tag").isin(*OUTPUT_TAGS), F.lit(False)), reason).otherwise(F.col(f"_{TAG_PROFILE}"))
    return (parsed.withColumn("reason", F.coalesce(other, F.when(bad_status, F.lit("bad_value"))))
                  .drop(*[f"_{tag}" for tag in OUTPUT_TAGS]))


def decode_service_outputs(messages: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """One typed row for each valid reservation or profile record of a log; profile columns are null for reservations.

    Copies of one record count once; equal messages under other offsets each
    give a row. Texts stay as they are, ``parameters`` keep their order and repeated keys,
    and a null list stays apart from an empty one. Other messages are dropped
    (``quarantined_outputs`` lists them) or, with ``on_error="fail"``, stop the job.
    """
    message = W.message_struct("_v", TAG_PROFILE)
    typed = _inspect(messages).select(
        "topic", "partition", "offset", "reason", "tag", F.col("key").cast("string").alias("request_key"), F.col("timestamp").alias("ts"),
        F.when(F.col("tag") == TAG_PROFILE, message).alias("_m")).dropDuplicates(RECORD_ID)
    data, state = F.col("_m.data"), F.col("_m.data.state")
    return enforce(typed, on_error).select(
        "topic", "tag", "request_key", "ts", F.col("_m.status").alias("status"), F.col("_m.actualTimestamp").alias("actual_timestamp"),
        data["appNumber"].alias("app_number"), data["segmentCodeId"].alias("segment_code_id"), data["rate"].alias("rate"),
        data["rawId"].alias("raw_id"), state["code"].alias("state_code"), state["name"].alias("state_name"),
        state["isFinal"].alias("is_final"), state["parameters"].alias("parameters"))


def quarantined_outputs(messages: DataFrame) -> DataFrame:
    """Messages that are neither a valid reservation nor a valid profile, with their first reason."""
    return _inspect(messages).select(*LOG_COLUMNS, "reason").dropDuplicates(RECORD_ID).filter(F.col("reason").isNotNull())


def encode_service_outputs(rows: DataFrame) -> DataFrame:
    """Decoded rows as messages again: ``key, value, topic, timestamp``."""
    value: Column = F.when(F.col("tag") == TAG_RESERVATION, W.encode_message(TAG_RESERVATION, None)).otherwise(profile_value())
    return rows.select(K.encode_text_key("request_key").alias("key"), value.alias("value"), "topic", F.col("ts").alias("timestamp"))
