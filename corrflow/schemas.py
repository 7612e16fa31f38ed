"""Schemas of message logs and of the five tagged message types.

A *log table* has the columns a streaming message source delivers: one row per
delivered record. A message value is UTF-8 JSON text whose ``_t`` property
names its type. The field specs below drive validation, decoding and encoding;
nested dicts are JSON objects, strings name the expected kind of value.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]

# Type tags of the wire format, one per message type.
TAG_REQUEST = "rcpc"        # credit-profile create request
TAG_RESERVATION = "ran"     # reserve-application-number request
TAG_REPLY = "anr"           # application-number response
TAG_PROFILE = "cpcr"        # credit-profile create response
TAG_RATE = "irbcsc"         # rate by customer segment code

# Topic names of the service.
TOPIC_RESERVATIONS = "app-number-request"
TOPIC_RATES = "segment-code-table"
TOPIC_PROFILES = "profile-response"

# Field specs in wire (schema) order. Kinds: string, int, bigint, double,
# boolean, date, object (nested dict), pairs (list of key/value objects).
MESSAGE_FIELDS = {
    TAG_REQUEST: {
        "appSequence": "string",
        "participant": {
            "surname": "string",
            "name": "string",
            "patronymic": "string",
            "contact": {
                "typeCode": "string",
                "phoneNumber": "string",
                "email": "string",
            },
        },
    },
    TAG_RESERVATION: {},
    TAG_REPLY: {
        "reservedAppNumber": "bigint",
    },
    TAG_PROFILE: {
        "status": "string",
        "actualTimestamp": "bigint",
        "data": {
            "appNumber": "bigint",
            "segmentCodeId": "int",
            "rate": "double",
            "rawId": "string",
            "state": {
                "code": "string",
                "name": "string",
                "isFinal": "boolean",
                "parameters": "pairs",
            },
        },
    },
    TAG_RATE: {
        "customerSegmentCode": "int",
        "id": "string",
        "serviceCode": "int",
        "rate": "double",
        "startDate": "date",
        "endDate": "date",
    },
}

# Profile status values of the service.
STATUS_SUCCESS = "SUCCESS"
STATUS_ERROR = "ERROR"

PARAMETERS_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
]))

# Flat columns of a credit profile row, in output order.
PROFILE_COLUMNS = [
    "request_key", "request_partition", "request_offset", "request_ts",
    "reply_partition", "reply_offset", "reply_ts", "matched", "app_number",
    "status", "actual_timestamp", "segment_code_id", "rate", "raw_id",
    "state_code", "state_name", "is_final", "parameters",
]

PROFILE_KEY = ["request_partition", "request_offset", "reply_partition", "reply_offset"]

CURRENT_RATE_COLUMNS = [
    "segment_key", "customer_segment_code", "id", "service_code", "rate",
    "start_date", "end_date", "log_offset", "log_timestamp",
]
