import datetime as dt

from pyspark.sql import functions as F

import brute as B
from corrflow.plans import profiles as P
from corrflow.plans import replies as RP
from corrflow.sources.logs import read_log
from helpers import at, int_key, log, rate_value, reply_value, request_value

K1 = "00000000-0000-0000-0000-000000000001"
K2 = "00000000-0000-0000-0000-000000000002"
K3 = "00000000-0000-0000-0000-000000000003"
NOON = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


def scenario(spark):
    """Three requests answered at once, after 9 s and at once; two rates (names made up for the test)."""
    requests = log(spark, "profile-request", [
        (K1.encode(), request_value(K1, "Алия", "Садыкова"), 0, 0, at(0)),
        (K2.encode(), request_value(K2, "Марк", "Литвин", "+7 702 555 01 77"), 0, 1, at(20)),
        (K3.encode(), request_value(K3, "Дана", "Ахметова", "+7 705 555 01 93"), 0, 2, at(18020)),
    ])
    replies = log(spark, "app-number-response", [
        (K1.encode(), reply_value(4200017365), 0, 0, at(10)),
        (K2.encode(), reply_value(4200017402), 0, 1, at(9020)),
        (K3.encode(), reply_value(4200017519), 0, 2, at(18030)),
    ])
    rates = log(spark, "segment-code-table", [
        (int_key(2), rate_value(2, 7.35), 0, 0, at(-5)),
        (int_key(1), rate_value(1, 4.8), 0, 1, at(-4)),
    ])
    return requests, replies, rates


def test_three_request_scenario(spark):
    requests, replies, rates = scenario(spark)
    rows = {r.request_key: r for r in P.credit_profiles(requests, replies, rates, clock=F.lit(NOON)).collect()}
    assert {k: rows[k].app_number for k in rows} == {K1: 4200017365, K2: None, K3: 4200017519}
    assert {k: rows[k].state_name for k in rows} == {K1: "Алия", K2: "Марк", K3: "Дана"}
    for r in rows.values():
        assert (r.status, r.rate, r.segment_code_id, r.raw_id, r.state_code, r.is_final, r.parameters) == \
            ("SUCCESS", 4.8, 1, "rawID", "code", True, None)
        assert r.actual_timestamp == 1704456000000
    assert P.reserve_app_numbers(requests).count() == 3


def test_window_edges_and_fan_out(spark):
    q = [(K1.encode(), request_value(K1), 0, 0, at(10_000)), (K1.encode(), request_value(K1), 0, 1, at(10_000)),
         (K2.encode(), request_value(K2), 0, 2, at(50_000)), (None, request_value(K3), 0, 3, at(50_000))]
    r = [(K1.encode(), reply_value(1), 0, 0, at(7_000)), (K1.encode(), reply_value(2), 0, 1, at(13_000)),
         (K1.upper().encode(), reply_value(3), 0, 2, at(13_001)), (K1.encode(), reply_value(None), 0, 3, at(6_999)),
         (K2.encode(), reply_value(None), 0, 4, at(50_500)), (K3.encode(), reply_value(9), 0, 5, at(50_000)),
         (K2.encode(), None, 0, 6, at(50_000))]
    pairs = P.correlate_replies(log(spark, "q", q), log(spark, "r", r)).collect()
    k1 = sorted((p.request_offset, p.reply_offset, p.delay_ms) for p in pairs if p.request_key == K1)
    assert k1 == [(0, 0, -3000), (0, 1, 3000), (1, 0, -3000), (1, 1, 3000)]
    k2 = [p for p in pairs if p.request_key == K2]
    assert len(k2) == 1 and k2[0].matched and k2[0].app_number is None
    assert len(pairs) == 5
    reservations = P.reserve_app_numbers(log(spark, "q", q)).collect()
    assert len(reservations) == 4 and sum(1 for x in reservations if x.key is None) == 1
    assert all(bytes(x.value) == b'{"_t":"ran"}' for x in reservations)


def test_unanswered_request_and_orphan(spark):
    q = [(K1.encode(), request_value(K1), 0, 0, at(0))]
    r = [(K1.encode(), reply_value(5), 0, 0, at(3001)), (K2.encode(), reply_value(6), 0, 1, at(0))]
    pairs = P.correlate_replies(log(spark, "q", q), log(spark, "r", r)).collect()
    assert [(p.matched, p.reply_offset, p.delay_ms) for p in pairs] == [(False, None, None)]
    late = RP.late_replies(log(spark, "q", q), log(spark, "r", r)).collect()
    assert [(x.reply_offset, x.late_by_ms, x.app_number) for x in late] == [(0, 3001, 5)]
    orphans = RP.orphan_replies(log(spark, "q", q), log(spark, "r", r)).collect()
    assert [(x.reply_offset, x.request_key) for x in orphans] == [(1, K2)]


def test_profiles_match_row_by_row_model(spark, data_dir):
    d = f"{data_dir}/odd"
    exp = B.pairs(B.valid_requests(f"{d}/request_log.parquet"), B.valid_replies(f"{d}/reply_log.parquet"))
    rate1 = B.current_rates(f"{d}/rate_log.parquet").get(1, {}).get("rate")
    got = P.credit_profiles(read_log(spark, d, "request_log"), read_log(spark, d, "reply_log"),
                            read_log(spark, d, "rate_log")).collect()

    def none_last(x):
        return (x is None, x)
    e = sorted((p["request_partition"], p["request_offset"], none_last(p["reply_partition"]),
                none_last(p["reply_offset"]), p["matched"], none_last(p["app_number"]), none_last(p["given_name"]))
               for p in exp)
    g = sorted((r.request_partition, r.request_offset, none_last(r.reply_partition), none_last(r.reply_offset),
                r.matched, none_last(r.app_number), none_last(r.state_name)) for r in got)
    assert e == g
    assert {r.rate for r in got} == {rate1}


def test_window_sensitivity_laws(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    rows = RP.window_sensitivity(read_log(spark, d, "request_log"), read_log(spark, d, "reply_log")).collect()
    rows = sorted(rows, key=lambda r: r.window_ms)
    assert len({r.matched + r.timeouts for r in rows}) == 1
    assert all(a.matched <= b.matched and a.pairs <= b.pairs for a, b in zip(rows, rows[1:]))
    at3 = [r for r in rows if r.window_ms == 3000][0]
    pairs = P.correlate_replies(read_log(spark, d, "request_log"), read_log(spark, d, "reply_log"))
    assert at3.pairs == pairs.filter("matched").count()
    assert at3.timeouts == pairs.filter("not matched").count()


def test_backfill_ranges_unite_to_whole(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    logs = [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]
    key = ["request_partition", "request_offset", "reply_partition", "reply_offset"]
    whole = {tuple(r) for r in P.credit_profiles(*logs).select(*key).collect()}
    cuts = ["1969-01-01", "2024-02-01", "2024-03-01", "2030-01-01"]
    parts = set()
    for lo, hi in zip(cuts, cuts[1:]):
        parts |= {tuple(r) for r in P.backfill_profiles(*logs, lo, hi).select(*key).collect()}
    assert parts == whole
