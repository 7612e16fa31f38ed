"""Rate reports against the row-by-row model, the publishing job, and plan shape."""

import json
import os
import tempfile
from collections import defaultdict

import brute as B
from corrflow import catalog
from corrflow.plans import decode as D
from corrflow.plans import outputs as O
from corrflow.plans import rates as R
from corrflow.plans import service as S
from corrflow.sources.logs import read_log, read_table


def valid_rate_records(path):
    out = []
    for r in B.records(path):
        if r["key"] is None or B.reason(r, "irbcsc") is not None:
            continue
        state, obj = B.parse(r["value"])
        out.append((r, int.from_bytes(r["key"], "big", signed=True), obj))
    return out


def test_rate_versions_and_key_mismatch(spark, data_dir):
    d = f"{data_dir}/odd"
    recs = valid_rate_records(f"{d}/rate_log.parquet")
    by_key = defaultdict(list)
    for r, seg, obj in recs:
        by_key[seg].append((r["offset"], r["partition"], r["timestamp"]))
    expected = {}
    for seg, items in by_key.items():
        items.sort()
        for i, (off, part, ts) in enumerate(items):
            expected[(seg, part, off)] = items[i + 1][2].replace(tzinfo=None) if i + 1 < len(items) else None
    got = {(r.segment_key, r.log_partition, r.log_offset): r.valid_to
           for r in R.rate_versions(read_log(spark, d, "rate_log")).collect()}
    assert got == expected
    expected = set()
    for r, seg, obj in recs:
        if obj is not None:
            code = obj.get("customerSegmentCode")
            if code is None or int(code) != seg:
                expected.add((r["partition"], r["offset"]))
    got = {(r.partition, r.offset) for r in R.rate_key_mismatch(read_log(spark, d, "rate_log")).collect()}
    assert got == expected


def test_expired_rate_usage(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    logs = [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]
    entry = R.current_rates(logs[2]).filter("segment_key = 1").first()
    got = S.expired_rate_usage(*logs).collect()
    pairs = B.pairs(B.valid_requests(f"{d}/request_log.parquet"), B.valid_replies(f"{d}/reply_log.parquet"))
    ts = {(q["partition"], q["offset"]): q["ts"].date() for q in B.valid_requests(f"{d}/request_log.parquet")}
    expected = 0
    for p in pairs:
        day = ts[(p["request_partition"], p["request_offset"])]
        if (entry.start_date and entry.start_date > day) or (entry.end_date and entry.end_date < day):
            expected += 1
    assert len(got) == expected


def test_publish_job_appends_decodable_records(spark, data_dir):
    d = f"{data_dir}/odd"
    sheet = read_table(spark, d, "rate_sheet")
    changelog = os.path.join(tempfile.mkdtemp(prefix="run-"), "rate_log")
    rejected = O.publish_rate_sheet(sheet, read_log(spark, d, "rate_log"), changelog)
    assert rejected.count() == sheet.filter("customer_segment_code is null").count()
    written = spark.read.parquet(changelog)
    assert written.count() == sheet.filter("customer_segment_code is not null").count()
    assert D.validate_log(written, "irbcsc").count() == 0
    value = json.loads(bytes(written.first().value))
    assert list(value) == ["_t", "customerSegmentCode", "id", "serviceCode", "rate", "startDate", "endDate"]


def test_flagship_plan_shape(spark, data_dir):
    df = catalog.credit_profiles(spark, f"{data_dir}/sf0.01")
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastNestedLoopJoin" in plan or "BroadcastHashJoin" in plan
    assert "_l_bucket" in plan


def test_backfill_pushes_time_filters_to_the_scan(spark, data_dir):
    df = catalog.backfill_profiles(spark, f"{data_dir}/sf0.01", "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line]
    request_scan = [s for s in scans if "request_log" in s][0]
    reply_scan = [s for s in scans if "reply_log" in s][0]
    assert "GreaterThanOrEqual(timestamp,2024-02-01 00:00:00.0)" in request_scan
    assert "GreaterThanOrEqual(timestamp,2024-01-31 23:59:57.0)" in reply_scan


def test_reports_without_values_do_not_read_them(spark, data_dir):
    for name in ("hot_keys", "offset_gaps", "late_arrivals"):
        plan = getattr(catalog, name)(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        schemas = [line[line.find("ReadSchema"):] for line in plan.split("\n") if "ReadSchema" in line]
        assert schemas and all("value:binary" not in s for s in schemas), name
