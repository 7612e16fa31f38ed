"""Reports checked against the row-by-row model on the sf0.01 tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest

import brute as B
from corrflow.plans import replies as RP
from corrflow.plans import requests as RQ
from corrflow.plans import service as S
from corrflow.sources.logs import read_log
from helpers import at, log, reply_value, request_value


@pytest.fixture(scope="module")
def model(data_dir):
    d = f"{data_dir}/sf0.01"
    requests = B.valid_requests(f"{d}/request_log.parquet")
    replies = B.valid_replies(f"{d}/reply_log.parquet")
    return d, requests, replies, B.pairs(requests, replies)


def spark_ms(value: dt.datetime) -> int:
    """Milliseconds of a timestamp collected from Spark (naive values are UTC in this session)."""
    return B.ms(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))


def logs(spark, d, *names):
    return [read_log(spark, d, n) for n in names]


def test_reply_latency_stats(spark, model):
    d, requests, replies, pairs = model
    by_day = defaultdict(list)
    ts = {(q["partition"], q["offset"]): q["ts"] for q in requests}
    for p in pairs:
        by_day[ts[(p["request_partition"], p["request_offset"])].date()].append(p)
    got = {r.day: r for r in RP.reply_latency_stats(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert set(got) == set(by_day)
    for day, rows in by_day.items():
        matched = {(p["request_partition"], p["request_offset"]) for p in rows if p["matched"]}
        reqs = {(p["request_partition"], p["request_offset"]) for p in rows}
        delays = [p["delay_ms"] for p in rows if p["matched"]]
        g = got[day]
        assert (g.requests, g.matched, g.timeouts, g.pairs) == (len(reqs), len(matched), len(reqs) - len(matched),
                                                                 len(delays))
        assert g.null_numbers == sum(1 for p in rows if p["matched"] and p["app_number"] is None)
        if delays:
            assert (g.min_delay_ms, g.max_delay_ms) == (min(delays), max(delays))
            assert math.isclose(g.avg_delay_ms, sum(delays) / len(delays))


def test_multi_reply_and_fanout(spark, model):
    d, requests, replies, pairs = model
    per_req = defaultdict(list)
    for p in pairs:
        if p["matched"]:
            per_req[(p["request_partition"], p["request_offset"])].append(p["app_number"])
    expected = {k: sorted({n for n in v if n is not None}) for k, v in per_req.items() if len(v) >= 2}
    got = {(r.request_partition, r.request_offset): list(r.numbers)
           for r in RP.multi_reply_requests(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert got == expected
    rows = Counter(p["key"] for p in pairs)
    reqs = Counter(q["key"] for q in requests if q["key"])
    reps = Counter(r["key"] for r in replies if r["key"])
    ranked = sorted(reqs, key=lambda k: (-rows[k], k))[:100]
    got = RP.join_fanout(*logs(spark, d, "request_log", "reply_log")).orderBy("rank").collect()
    assert [(r.request_key, r.requests, r.replies, r.join_rows) for r in got] == \
        [(k, reqs[k], reps[k], rows[k]) for k in ranked]


def test_orphans_collisions_and_mismatch(spark, model):
    d, requests, replies, pairs = model
    keys = {q["key"] for q in requests if q["key"]}
    expected = {(r["partition"], r["offset"]) for r in replies if r["key"] and r["key"] not in keys}
    got = {(r.reply_partition, r.reply_offset) for r in RP.orphan_replies(*logs(spark, d, "request_log",
                                                                                 "reply_log")).collect()}
    assert got == expected
    by_number = defaultdict(set)
    for r in replies:
        if r["key"] and r["app_number"] is not None:
            by_number[r["app_number"]].add(r["key"])
    expected = {n: sorted(k) for n, k in by_number.items() if len(k) >= 2}
    got = {r.app_number: list(r.keys) for r in RP.app_number_collisions(*logs(spark, d, "reply_log")).collect()}
    assert got == expected
    expected = {(q["partition"], q["offset"]) for q in requests
                if q["key"] and (q["app_sequence"] is None or q["app_sequence"].lower() != q["key"])}
    got = {(r.partition, r.offset) for r in RQ.key_payload_mismatch(*logs(spark, d, "request_log")).collect()}
    assert got == expected


def test_phones_contacts_conflicts(spark, model):
    d, requests, replies, pairs = model

    def phone(p):
        digits = re.sub(r"[^0-9]", "", p or "")
        return "7" + digits[1:] if len(digits) == 11 and digits[0] == "8" else digits
    groups = defaultdict(list)
    for q in requests:
        if phone(q["phone_number"]):
            groups[phone(q["phone_number"])].append(q)
    expected = {k: (len(v), len({q["key"] for q in v if q["key"]})) for k, v in groups.items()
                if len({q["key"] for q in v if q["key"]}) >= 2}
    got = {r.phone_key: (r.records, r.distinct_keys) for r in RQ.requests_per_phone(*logs(spark, d, "request_log")).collect()}
    assert got == expected

    def filled(x):
        return x is not None and x.strip() != ""
    days = defaultdict(list)
    for q in requests:
        days[q["ts"].date()].append(q)
    got = {r.day: tuple(r)[1:] for r in RQ.contact_completeness(*logs(spark, d, "request_log")).collect()}
    for day, qs in days.items():
        assert got[day] == (len(qs), sum(filled(q["email"]) for q in qs), sum(filled(q["patronymic"]) for q in qs),
                            sum(q["type_code"] == "full" for q in qs),
                            sum(q["type_code"] is not None and q["type_code"] != "full" for q in qs),
                            sum(q["type_code"] is None for q in qs))
    fields = ("app_sequence", "surname", "given_name", "patronymic", "type_code", "phone_number", "email")
    variants = defaultdict(set)
    counts = Counter()
    for q in requests:
        if q["key"]:
            variants[q["key"]].add(tuple(q[f] for f in fields))
            counts[q["key"]] += 1
    expected = {k: (counts[k], len(v)) for k, v in variants.items() if len(v) >= 2}
    got = {r.request_key: (r.records, r.variants) for r in RQ.conflicting_requests(*logs(spark, d, "request_log")).collect()}
    assert got == expected


def test_histogram_and_late_replies(spark, model):
    d, requests, replies, _ = model
    wide = B.pairs(requests, replies, 60_000)
    buckets = defaultdict(list)
    for p in wide:
        if p["matched"]:
            buckets[(p["delay_ms"] // 250) * 250].append((p["request_partition"], p["request_offset"]))
    expected = {b: (len(v), len(set(v))) for b, v in buckets.items()}
    got = {r.bucket_start_ms: (r.pairs, r.requests)
           for r in RP.reply_delay_histogram(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert got == expected
    by_key = defaultdict(list)
    for r in replies:
        if r["key"]:
            by_key[r["key"]].append(r)
    timed_out = [q for q in requests if q["key"] and not any(
        abs(B.ms(r["ts"]) - B.ms(q["ts"])) <= 3000 for r in by_key[q["key"]])]
    expected = {}
    for q in timed_out:
        later = [r for r in by_key[q["key"]] if B.ms(r["ts"]) > B.ms(q["ts"]) + 3000]
        if later:
            first = min(later, key=lambda r: (r["ts"], r["partition"], r["offset"]))
            expected[(q["partition"], q["offset"])] = (first["partition"], first["offset"],
                                                       B.ms(first["ts"]) - B.ms(q["ts"]))
    got = {(r.request_partition, r.request_offset): (r.reply_partition, r.reply_offset, r.late_by_ms)
           for r in RP.late_replies(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert got == expected


def test_outages_and_anomalies(spark, model):
    d, requests, replies, _ = model
    times = sorted({B.ms(r["ts"]) for r in replies})
    req_ms = sorted(B.ms(q["ts"]) for q in requests)
    expected = {}
    for a, b in zip(times, times[1:]):
        if b - a > 300_000:
            expected[a] = (b - a, sum(1 for t in req_ms if a < t < b))
    got = {spark_ms(r.gap_start): (r.duration_ms, r.requests)
           for r in RP.reply_outages(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert got == expected
    hours = Counter(B.ms(q["ts"]) // 3_600_000 for q in requests)
    lo, hi = min(hours), max(hours)
    expected = {}
    for h in range(lo + 7 * 24, hi + 1):
        base = [hours.get(h - k * 24, 0) for k in range(1, 8)]
        mean = sum(base) / 7
        sd = math.sqrt(sum((x - mean) ** 2 for x in base) / 7)
        c = hours.get(h, 0)
        if c > mean + 3 * sd or c < mean - 3 * sd:
            expected[h] = "high" if c > mean else "low"
    got = {spark_ms(r.hour_start) // 3_600_000: r.direction
           for r in RQ.hourly_volume_anomalies(*logs(spark, d, "request_log")).collect()}
    assert got == expected


def test_identity_groups(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    requests = B.valid_requests(f"{d}/request_log.parquet")
    replies = B.valid_replies(f"{d}/reply_log.parquet")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for q in requests:
        if q["key"]:
            find("k:" + q["key"])
        if q["app_sequence"] is not None:
            find("s:" + q["app_sequence"].lower())
            if q["key"]:
                union("k:" + q["key"], "s:" + q["app_sequence"].lower())
    for r in replies:
        if r["key"]:
            find("k:" + r["key"])
        if r["app_number"] is not None:
            find("n:" + str(r["app_number"]))
            if r["key"]:
                union("k:" + r["key"], "n:" + str(r["app_number"]))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.node: (r.group_id, r.group_size)
           for r in S.application_identity_groups(*logs(spark, d, "request_log", "reply_log")).collect()}
    assert got == expected


def test_identity_groups_search_only_shared_links(spark, monkeypatch):
    ids = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(6)]
    q = log(spark, "q", [(ids[i].encode(), request_value(ids[0] if i == 1 else ids[i]), 0, i, at(i)) for i in range(5)] + [(None, request_value("alone"), 0, 9, at(9))])
    r = log(spark, "r", [(ids[i].encode(), reply_value(7 if i in (1, 2) else 10 + i), 0, i, at(i)) for i in range(6)])
    searched, search = [], S.connected_components
    monkeypatch.setattr(S, "connected_components", lambda edges: searched.append(edges.count()) or search(edges))
    got = {x.node: (x.group_id, x.group_size) for x in S.application_identity_groups(q, r).collect()}
    # Requests 0 and 1 share a sequence, 1 and 2 a number.
    assert searched == [2]
    group = {f"k:{i}" for i in ids[:3]} | {f"s:{ids[0]}", f"s:{ids[2]}", "n:7", "n:10"}
    assert {n for n, (g, size) in got.items() if g == f"k:{ids[0]}" and size == 7} == group
    assert got["s:alone"] == ("s:alone", 1) and got["n:15"] == (f"k:{ids[5]}", 2)


def test_approximations_and_sample(spark, model):
    d, requests, replies, pairs = model
    keys = defaultdict(set)
    for q in requests:
        if q["key"]:
            keys[q["ts"].date()].add(q["key"])
    got = {r.day: r.distinct_keys for r in RQ.distinct_keys_daily_approx(*logs(spark, d, "request_log")).collect()}
    assert set(got) == set(keys)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in keys.items())
    ts = {(q["partition"], q["offset"]): q["ts"].date() for q in requests}
    delays = defaultdict(list)
    for p in pairs:
        if p["matched"]:
            delays[ts[(p["request_partition"], p["request_offset"])]].append(p["delay_ms"])
    got = {r.day: r for r in RP.reply_delay_quantiles_approx(*logs(spark, d, "request_log", "reply_log")).collect()}
    for day, ds in delays.items():
        ds.sort()
        for q, value in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            exact = ds[max(0, math.ceil(q * len(ds)) - 1)]
            assert abs(value - exact) <= max(20, 0.05 * abs(exact)), (day, q)
    first = {tuple(r) for r in RQ.request_sample(*logs(spark, d, "request_log"), 0.1, 7).collect()}
    again = {tuple(r) for r in RQ.request_sample(*logs(spark, d, "request_log"), 0.1, 7).collect()}
    assert first == again
    per_day = Counter(r[2].date() for r in first)
    all_days = Counter(q["ts"].date() for q in requests)
    for day, n in all_days.items():
        assert abs(per_day.get(day, 0) - n * 0.1) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
