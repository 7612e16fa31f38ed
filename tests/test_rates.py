import datetime as dt

import brute as B
from corrflow.functions import keys as K
from corrflow.plans import decode as D
from corrflow.plans import rates as R
from corrflow.plans import service as S
from corrflow.sources.logs import read_log, read_table
from helpers import at, int_key, log, rate_value

from pyspark.sql import functions as F


def test_current_rates_match_row_by_row_model(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        d = f"{data_dir}/{folder}"
        expected = {k: v["rate"] for k, v in B.current_rates(f"{d}/rate_log.parquet").items()}
        got = {r.segment_key: r.rate for r in R.current_rates(read_log(spark, d, "rate_log")).collect()}
        assert got == expected


def test_fold_rules(spark):
    rows = [(int_key(1), rate_value(1, 1.0), 0, 0, at(0)), (int_key(1), rate_value(1, 2.0), 0, 1, at(1)),
            (int_key(2), rate_value(2, 3.0), 0, 2, at(2)), (int_key(2), None, 0, 3, at(3)),
            (int_key(3), rate_value(3, 4.0), 0, 4, at(4)), (int_key(3), None, 0, 5, at(5)),
            (int_key(3), rate_value(3, 5.0), 0, 6, at(6)), (None, rate_value(4, 6.0), 0, 7, at(7)),
            (int_key(-2), rate_value(7, 7.0), 0, 8, at(8)), (int_key(5), b"null", 0, 9, at(9))]
    got = {r.segment_key: (r.rate, r.customer_segment_code) for r in R.current_rates(log(spark, "r", rows)).collect()}
    assert got == {1: (2.0, 1), 3: (5.0, 3), -2: (7.0, 7)}


def test_int_key_laws(spark):
    df = spark.createDataFrame([(1,), (-2,), (2147483647,), (0,)], "n int")
    rows = df.select("n", K.encode_int_key("n").alias("b")).select("n", "b", K.int_key_value("b").alias("back")).collect()
    assert {r.n: bytes(r.b).hex().upper() for r in rows} == {1: "00000001", -2: "FFFFFFFE", 2147483647: "7FFFFFFF",
                                                             0: "00000000"}
    assert all(r.n == r.back for r in rows)


def test_dates_both_wire_forms(spark):
    rows = [(int_key(1), b'{"_t":"irbcsc","startDate":[2024,1,5],"endDate":"2024-01-05"}', 0, 0, at(0)),
            (int_key(1), b'{"_t":"irbcsc","startDate":[2024,2,30],"endDate":"2024-13-01"}', 0, 1, at(0)),
            (int_key(1), b'{"_t":"irbcsc","startDate":"2024-1-5"}', 0, 2, at(0))]
    got = {r.offset: r for r in R.normalize_rate_dates(log(spark, "r", rows)).collect()}
    assert got[0].start_date == got[0].end_date == dt.date(2024, 1, 5)
    assert got[0].start_wire == "[2024,1,5]" and got[0].dates_ok
    assert got[1].start_date is None and not got[1].dates_ok
    assert got[2].start_date is None and got[2].end_date is None and not got[2].dates_ok


def test_published_rates_decode_back_to_the_sheet(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    sheet = read_table(spark, d, "rate_sheet")
    rate_log = read_log(spark, d, "rate_log")
    published = R.publish_rates(sheet, rate_log)
    tops = {r.partition: r.m for r in rate_log.groupBy("partition").agg(F.max("offset").alias("m")).collect()}
    rows = published.collect()
    assert len(rows) == sheet.filter("customer_segment_code is not null").count()
    assert all(r.offset > tops.get(r.partition, -1) for r in rows)
    assert len({(r.partition, r.offset) for r in rows}) == len(rows)
    as_log = published.withColumn("timestamp", F.current_timestamp())
    decoded = D.decode_rate_changelog(as_log).select("segment_key", "customer_segment_code", "id", "service_code",
                                                     "rate", "start_date", "end_date")
    original = (sheet.filter("customer_segment_code is not null")
                .select(F.col("customer_segment_code").alias("segment_key"), *R.SHEET_COLUMNS))
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(map(tuple, original.collect()), key=repr)


def test_asof_rate_matches_scan(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    logs = [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]
    got = {(r.request_partition, r.request_offset, r.reply_partition, r.reply_offset): r.asof_rate
           for r in S.asof_rate_profiles(*logs).collect()}
    versions = [r for r in B.records(f"{d}/rate_log.parquet")
                if r["key"] == int_key(1) and B.reason(r, "irbcsc") is None]
    versions.sort(key=lambda r: (r["timestamp"], r["offset"], r["partition"]))
    import bisect
    times = [v["timestamp"] for v in versions]
    reqs = {(q["partition"], q["offset"]): q["ts"] for q in B.valid_requests(f"{d}/request_log.parquet")}
    for (rp, ro, _, _), rate in got.items():
        i = bisect.bisect_right(times, reqs[(rp, ro)]) - 1
        expected = None
        if i >= 0:
            state, obj = B.parse(versions[i]["value"])
            expected = None if obj is None or obj.get("rate") is None else float(obj["rate"])
        assert rate == expected


def test_lookup_by_segment_column_keeps_every_row(spark):
    rates = R.current_rates(log(spark, "r", [
        (int_key(1), rate_value(1, 1.5), 0, 0, at(0)), (int_key(2), rate_value(2, None), 0, 1, at(1)),
        (int_key(3), rate_value(3, 3.5), 0, 2, at(2)), (int_key(3), None, 0, 3, at(3)),
        (int_key(-2), rate_value(-2, 9.0, end=(2020, 1, 1)), 0, 4, at(4))]))
    probe = spark.createDataFrame([(1, 1), (2, 2), (3, 3), (4, None), (5, 7), (6, -2), (7, 1)], "id int, seg int")
    from corrflow.plans import profiles as P
    got = {r.id: (r.segment_code_id, r.rate) for r in P.lookup_rates(probe, rates, F.col("seg")).collect()}
    assert got == {1: (1, 1.5), 2: (2, None), 3: (3, None), 4: (None, None), 5: (7, None), 6: (-2, 9.0),
                   7: (1, 1.5)}
