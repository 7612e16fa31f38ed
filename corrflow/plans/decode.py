"""Decoding message logs into typed tables, with a quarantine for bad records.

Each log is parsed once per record; the first reject reason and the typed
fields come from the same parsed value. Copies of one record (rows sharing
topic, partition and offset) are dropped after the payload has been reduced
to its typed columns, so the dedup shuffle carries narrow rows only.

The accept/reject filter is applied *after* that dedup on purpose: a filter
directly above the parsing projection would be pushed below it by the
optimizer and re-parse the JSON inside every branch of the reason
expression, while a filter on an aggregate's output stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corrflow.functions import keys as K
from corrflow.functions import wire as W
from corrflow.schemas import MESSAGE_FIELDS, RECORD_ID, TAG_RATE, TAG_REPLY, TAG_REQUEST

ON_ERROR_FAIL = "fail"
ON_ERROR_QUARANTINE = "quarantine"

# Typed columns of the decoded request and rate tables.
REQUEST_FIELDS_LIST = ["app_sequence", "surname", "given_name", "patronymic", "type_code", "phone_number", "email"]
RATE_FIELDS_LIST = ["customer_segment_code", "id", "service_code", "rate", "start_date", "end_date"]


def key_ok(tag: str, key: Column) -> Column:
    return K.int_key_ok(key) if tag == TAG_RATE else K.uuid_key_ok(key)


def inspect_log(log: DataFrame, tag: str) -> DataFrame:
    """Add the parsed value ``_v`` and the first reject reason ``reason`` (null when valid)."""
    return W.with_reject_reason(W.with_json_value(log), tag, key_ok(tag, F.col("key")), null_value_rejected=(tag == TAG_REQUEST))


def enforce(inspected: DataFrame, on_error: str) -> DataFrame:
    """Keep accepted records; in fail mode stop the job at the first rejected one."""
    if on_error == ON_ERROR_QUARANTINE:
        return inspected.filter(F.col("reason").isNull())
    if on_error != ON_ERROR_FAIL:
        raise ValueError(f"on_error must be {ON_ERROR_FAIL!r} or {ON_ERROR_QUARANTINE!r}")
    message = F.concat(F.lit("rejected record "), F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                       F.lit("@"), F.col("offset").cast("string"), F.lit(": "), F.col("reason"))
    ok = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return inspected.filter(ok)


def validate_log(log: DataFrame, tag: str) -> DataFrame:
    """Quarantine table: one row per rejected record with its first reason."""
    return (inspect_log(log, tag)
            .select("topic", "partition", "offset", "reason")
            .dropDuplicates(RECORD_ID)
            .filter(F.col("reason").isNotNull()))


def quarantine_rows(log: DataFrame, tag: str) -> DataFrame:
    """Rejected records with their reason, record time and raw columns, for a quarantine sink."""
    return (inspect_log(log, tag)
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reason")
            .dropDuplicates(RECORD_ID)
            .filter(F.col("reason").isNotNull()))


def _request_fields(message: Column) -> list[Column]:
    participant = message["participant"]
    contact = participant["contact"]
    return [
        message["appSequence"].alias("app_sequence"),
        participant["surname"].alias("surname"),
        participant["name"].alias("given_name"),
        participant["patronymic"].alias("patronymic"),
        contact["typeCode"].alias("type_code"),
        contact["phoneNumber"].alias("phone_number"),
        contact["email"].alias("email"),
    ]


REQUEST_FIELDS = REQUEST_FIELDS_LIST


DECODED_REQUEST_COLUMNS = ["topic", "partition", "offset", "ts", "request_key", *REQUEST_FIELDS_LIST]


def is_decoded(df: DataFrame, columns: list[str]) -> bool:
    """True for a table already in decoded form (as the decoded layer stores it), not a raw log."""
    return "value" not in df.columns and all(c in df.columns for c in columns)


def _one_each(typed: DataFrame, spread_by: tuple[str, ...]) -> DataFrame:
    """One row per record. Spread by part of the record id, the rows can then be joined on it where they are."""
    return (typed.repartition(*spread_by) if spread_by else typed).dropDuplicates(RECORD_ID)


def valid_requests(request_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """Accepted request records, one row each: record id, time, lower-case key and fields.

    Takes a raw request log, or a decoded request table from the decoded
    layer, which is returned with its columns as they are.
    """
    if is_decoded(request_log, DECODED_REQUEST_COLUMNS):
        return request_log.select(*DECODED_REQUEST_COLUMNS)
    typed = (inspect_log(request_log, TAG_REQUEST)
             .withColumn("_m", W.message_struct("_v", TAG_REQUEST))
             .select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "reason",
                     K.uuid_key_text("key").alias("request_key"), *_request_fields(F.col("_m"))))
    return enforce(_one_each(typed, spread_by), on_error).drop("reason")


def decode_requests(request_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Typed request rows with normalized keys."""
    return valid_requests(request_log, on_error).select("partition", "offset", "ts", "request_key", *REQUEST_FIELDS)


DECODED_REPLY_COLUMNS = ["topic", "partition", "offset", "ts", "request_key", "app_number"]


def valid_replies(reply_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE, spread_by: tuple[str, ...] = ()) -> DataFrame:
    """Accepted reply records that carry a value (tombstones skipped), one row each.

    Takes a raw reply log or a decoded reply table from the decoded layer.
    """
    if is_decoded(reply_log, DECODED_REPLY_COLUMNS):
        return reply_log.select(*DECODED_REPLY_COLUMNS)
    v = F.col("_v")
    typed = (inspect_log(reply_log, TAG_REPLY)
             .select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "reason",
                     (F.col("value").isNull() | W.is_json_null(v)).alias("tombstone"),
                     K.uuid_key_text("key").alias("request_key"),
                     W.message_struct(v, TAG_REPLY)["reservedAppNumber"].alias("app_number")))
    return enforce(_one_each(typed, spread_by), on_error).filter(~F.col("tombstone")).drop("reason", "tombstone")


def decode_replies(reply_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Typed application-number replies with normalized keys."""
    return valid_replies(reply_log, on_error).select("partition", "offset", "ts", "request_key", "app_number")


RATE_FIELDS = RATE_FIELDS_LIST


DECODED_RATE_COLUMNS = ["topic", "partition", "offset", "ts", "segment_key", "is_delete", *RATE_FIELDS_LIST]


def rate_changelog(rate_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Accepted rate changelog records, entries and deletes, one row each.

    Takes a raw rate log or a decoded changelog table from the decoded layer.
    """
    if is_decoded(rate_log, DECODED_RATE_COLUMNS):
        return rate_log.select(*DECODED_RATE_COLUMNS)
    v = F.col("_v")
    delete = F.col("value").isNull() | W.is_json_null(v)
    spec = MESSAGE_FIELDS[TAG_RATE]
    wire_names = ["customerSegmentCode", "id", "serviceCode", "rate", "startDate", "endDate"]
    payload = [F.when(~delete, W.field_value(v, f"$.{wire}", spec[wire])).alias(name)
               for wire, name in zip(wire_names, RATE_FIELDS)]
    typed = (inspect_log(rate_log, TAG_RATE)
             .select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "reason",
                     K.int_key_value("key").alias("segment_key"), delete.alias("is_delete"), *payload)
             .dropDuplicates(RECORD_ID))
    return enforce(typed, on_error).drop("reason")


def decode_rate_changelog(rate_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Typed rate entries and deletes, keeping offsets and tombstones for folding."""
    return rate_changelog(rate_log, on_error).select("partition", "offset", "ts", "segment_key", "is_delete",
                                                     *RATE_FIELDS)
