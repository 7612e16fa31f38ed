"""Log reports against the row-by-row model on the odd tables."""

from collections import Counter

import brute as B
from corrflow.plans import profiles as P
from corrflow.sources.logs import read_log

LOGS = [("request_log", "rcpc"), ("reply_log", "anr"), ("rate_log", "irbcsc")]


def test_latest_profile_per_key(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    requests = B.valid_requests(f"{d}/request_log.parquet")
    pairs = B.pairs(requests, B.valid_replies(f"{d}/reply_log.parquet"))
    reply_ts = {(r["partition"], r["offset"]): r["ts"] for r in B.valid_replies(f"{d}/reply_log.parquet")}
    req_ts = {(q["partition"], q["offset"]): q["ts"] for q in requests}
    best, count = {}, Counter()
    for p in pairs:
        rid = (p["request_partition"], p["request_offset"])
        rep = (p["reply_partition"], p["reply_offset"])
        order = (req_ts[rid], rid[0], rid[1], p["matched"],
                 reply_ts.get(rep) if p["matched"] else None, rep if p["matched"] else None)
        count[p["key"]] += 1
        if p["key"] not in best or (order[:4], order[4:] if p["matched"] else ()) > best[p["key"]][0]:
            best[p["key"]] = ((order[:4], order[4:] if p["matched"] else ()), p)
    logs = [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]
    got = {r.request_key: r for r in P.current_profile_per_key(P.credit_profiles(*logs)).collect()}
    assert set(got) == set(best)
    for key, (_, p) in best.items():
        g = got[key]
        assert (g.request_partition, g.request_offset, g.reply_partition, g.reply_offset, g.profile_count) == \
            (p["request_partition"], p["request_offset"], p["reply_partition"], p["reply_offset"], count[key])
