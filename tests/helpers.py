"""Small log tables built inside tests."""

import datetime as dt
import json

from corrflow.schemas import LOG_SCHEMA

DAY = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)


def at(ms: int) -> dt.datetime:
    """A record time ``ms`` milliseconds after midnight UTC of the test day."""
    return DAY + dt.timedelta(milliseconds=ms)


def request_value(key, name="Алия", surname="Садыкова", phone="+7 701 555 01 42", **extra) -> bytes:
    """A request message; the person and phone number are made up for the tests."""
    body = {"_t": "rcpc", "appSequence": key,
            "participant": {"surname": surname, "name": name, "patronymic": "Аркадьевна",
                            "contact": {"typeCode": "full", "phoneNumber": phone, "email": None}}}
    body.update(extra)
    return json.dumps(body, ensure_ascii=False).encode("utf-8")


def reply_value(number) -> bytes:
    return json.dumps({"_t": "anr", "reservedAppNumber": number}).encode("utf-8")


def rate_value(code, rate, start=(2023, 12, 1), end=(2024, 5, 31)) -> bytes:
    return json.dumps({"_t": "irbcsc", "customerSegmentCode": code, "id": "00000000-0000-0000-0000-0000000000a1",
                       "serviceCode": 11, "rate": rate, "startDate": list(start),
                       "endDate": list(end) if end else None}).encode("utf-8")


def log(spark, topic, rows):
    """rows: (key bytes|None, value bytes|None, partition, offset, time)."""
    return spark.createDataFrame([(k, v, topic, p, o, t) for k, v, p, o, t in rows], LOG_SCHEMA)


def int_key(n: int) -> bytes:
    return n.to_bytes(4, "big", signed=True)
