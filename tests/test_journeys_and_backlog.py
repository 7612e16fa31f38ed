"""Backlog, journeys, clock impact, tokens and repairs against a row-by-row model on the sf0.001 tables."""

import datetime as dt
import hashlib
import json
import re
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import brute as B
from corrflow import catalog

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(days=1)


def utc(value):
    return value if value is None or value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def read_times(path):
    first = {}
    for r in pq.read_table(path).to_pylist():
        at = (r["partition"], r["offset"])
        first[at] = min(first.get(at, r["consumed_at"]), r["consumed_at"])
    return first


def phone(p):
    digits = re.sub(r"[^0-9]", "", p or "")
    return "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits


def test_backlog_peaks(spark, tables):
    expected = {}
    for log in ("request", "reply"):
        first, changes = read_times(f"{tables}/{log}_arrivals.parquet"), defaultdict(list)
        for r in B.records(f"{tables}/{log}_log.parquet"):
            start, end = r["timestamp"], first.get((r["partition"], r["offset"]))
            if end is None or end <= start or start == EPOCH - dt.timedelta(milliseconds=1):
                continue
            day = start.replace(hour=0, minute=0, second=0, microsecond=0)
            while day < end:
                changes[r["topic"], day.date()] += [(max(start, day), 1), (min(end, day + DAY), -1)]
                day += DAY
        for at, steps in changes.items():
            level, best = 0, (0, None)
            for moment, step in sorted(steps):
                level += step
                best = (level, moment) if level > best[0] else best
            expected[at] = (*best, len(steps) // 2)
    got = {(r.topic, r.day): (r.peak_backlog, utc(r.peak_at), r.waited) for r in catalog.consumer_backlog_peaks(spark, tables).collect()}
    assert got == expected and got


def test_journeys(spark, tables):
    requests, replies = B.valid_requests(f"{tables}/request_log.parquet"), B.valid_replies(f"{tables}/reply_log.parquet")
    time = {(r["partition"], r["offset"]): r["ts"] for r in replies}
    hits = defaultdict(list)
    for p in B.pairs(requests, replies):
        if p["matched"]:
            hits[p["request_partition"], p["request_offset"]].append((time[p["reply_partition"], p["reply_offset"]], p["app_number"]))
    by_phone = defaultdict(list)
    for q in requests:
        if phone(q["phone_number"]):
            by_phone[phone(q["phone_number"])].append(q)
    expected = set()
    for number, sent in by_phone.items():
        journeys = []
        for q in sorted(sent, key=lambda q: q["ts"]):
            if not journeys or q["ts"] - journeys[-1][-1]["ts"] > dt.timedelta(minutes=30):
                journeys.append([])
            journeys[-1].append(q)
        for j in journeys:
            found = [hits[q["partition"], q["offset"]] for q in j]
            numbers = [at for h in found for at, n in h if n is not None]
            expected.add((number, j[0]["ts"], j[-1]["ts"], len(j), len({q["key"] for q in j if q["key"]}), sum(map(bool, found)), min(numbers, default=None)))
    got = [(r.phone_key, utc(r.started_at), utc(r.ended_at), r.requests, r.request_ids, r.answered, utc(r.first_number_at))
           for r in catalog.application_journeys(spark, tables).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_clock_impact(spark, tables):
    requests, replies = B.valid_requests(f"{tables}/request_log.parquet"), B.valid_replies(f"{tables}/reply_log.parquet")

    def by_arrival(rows, log):
        first = read_times(f"{tables}/{log}_arrivals.parquet")
        return [r | {"ts": first[r["partition"], r["offset"]]} for r in rows if (r["partition"], r["offset"]) in first]

    def sets(requests, replies):
        found = defaultdict(set)
        for p in B.pairs(requests, replies):
            if p["matched"]:
                found[p["request_partition"], p["request_offset"]].add((p["reply_partition"], p["reply_offset"]))
        return found
    arrived = by_arrival(requests, "request")
    record, arrival = sets(requests, replies), sets(arrived, by_arrival(replies, "reply"))
    ids = [(q["partition"], q["offset"]) for q in arrived]
    expected = {i: (len(record[i]), len(arrival[i]), len(record[i] & arrival[i])) for i in ids if record[i] != arrival[i]}
    got = {(r.request_partition, r.request_offset): (r.record_replies, r.arrival_replies, r.common_replies)
           for r in catalog.arrival_clock_impact(spark, tables).collect()}
    assert got == expected and got


def test_tokens(spark, tables):
    def token(form):
        return hashlib.sha256(f"demo-secret:{form}".encode()).hexdigest() if form else None

    def plain(text):
        return unicodedata.normalize("NFC", text or "").strip().lower()
    expected = {(q["partition"], q["offset"]): (*[token(plain(q[c])) for c in ("surname", "given_name", "patronymic")],
                                                token(phone(q["phone_number"])), token(plain(q["email"])))
                for q in B.valid_requests(f"{tables}/request_log.parquet")}
    got = {(r.partition, r.offset): tuple(r)[5:] for r in catalog.pseudonymize_requests(spark, tables).collect()}
    assert got == expected


def test_repairs(spark, tables):
    def trim(obj, spec):
        return {k: trim(v, spec[k]) if isinstance(spec.get(k), dict) and isinstance(v, dict) else v for k, v in obj.items() if k in spec}
    expected = {}
    for log, tag in (("request", "rcpc"), ("reply", "anr"), ("rate", "irbcsc")):
        for r in B.records(f"{tables}/{log}_log.parquet"):
            if B.reason(r, tag) == "unknown_field":
                obj = json.loads(r["value"])
                value = json.dumps(trim(obj, {"_t": "s", **B.SPECS[tag]})).encode()
                if B.reason(r | {"value": value}, tag) is None:
                    expected[r["topic"], r["partition"], r["offset"]] = sorted(set(B.unknown(obj, B.SPECS[tag], True)))
    rows = catalog.repair_quarantined(spark, tables).collect()
    assert {(r.topic, r.partition, r.offset): r.removed for r in rows} == expected and rows
    for r in rows:
        tag = json.loads(bytes(r.value))["_t"]
        assert B.reason({"key": r.key and bytes(r.key), "value": bytes(r.value)}, tag) is None
