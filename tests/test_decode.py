import pytest

import brute as B
from corrflow.plans import decode as D
from corrflow.sources.logs import read_log
from helpers import log, reply_value, request_value

LOGS = [("request_log", "rcpc"), ("reply_log", "anr"), ("rate_log", "irbcsc")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,tag", LOGS)
def test_validate_log_matches_row_by_row_rules(spark, data_dir, folder, name, tag):
    path = f"{data_dir}/{folder}/{name}.parquet"
    expected = {(r["partition"], r["offset"]): B.reason(r, tag) for r in B.records(path)}
    expected = {k: v for k, v in expected.items() if v}
    got = {(r.partition, r.offset): r.reason
           for r in D.validate_log(read_log(spark, f"{data_dir}/{folder}", name), tag).collect()}
    assert got == expected


def test_decode_requests_fields(spark, data_dir):
    d = f"{data_dir}/odd"
    expected = {(r["partition"], r["offset"]): (r["key"], r["app_sequence"], r["surname"], r["given_name"],
                                                r["patronymic"], r["type_code"], r["phone_number"], r["email"])
                for r in B.valid_requests(f"{d}/request_log.parquet")}
    got = {(r.partition, r.offset): (r.request_key, r.app_sequence, r.surname, r.given_name, r.patronymic,
                                     r.type_code, r.phone_number, r.email)
           for r in D.decode_requests(read_log(spark, d, "request_log")).collect()}
    assert got == expected


def test_decode_replies_numbers(spark, data_dir):
    d = f"{data_dir}/odd"
    expected = {(r["partition"], r["offset"]): (r["key"], r["app_number"])
                for r in B.valid_replies(f"{d}/reply_log.parquet")}
    got = {(r.partition, r.offset): (r.request_key, r.app_number)
           for r in D.decode_replies(read_log(spark, d, "reply_log")).collect()}
    assert got == expected


def test_reasons_on_made_up_records(spark):
    # Deliberately broken records, made up for the test.
    key = b"00000000-0000-0000-0000-000000000001"
    rows = [
        (key, request_value(key.decode()), 0, 0, None),
        (b"{" + key + b"}", request_value(key.decode()), 0, 1, None),
        (key, None, 0, 2, None),
        (key, b"null", 0, 3, None),
        (key, b'{"_t":"rcpc","appSequence":"x"', 0, 4, None),
        (key, b'{"appSequence":"x"}', 0, 5, None),
        (key, b'{"_t":"RCPC","appSequence":"x"}', 0, 6, None),
        (key, request_value(key.decode(), channel="web"), 0, 7, None),
        (key, b'{"_t":"rcpc","appSequence":5,"participant":{}}', 0, 8, None),
        (key, b'{"_t":"rcpc","appSequence":"x","participant":null}', 0, 9, None),
        (None, b'{ "_t" : "rcpc",\n "participant": {"name": "\\u041f"} }', 0, 10, None),
        (key, b"\xff\xfe", 0, 11, None),
    ]
    import datetime as dt
    rows = [(k, v, p, o, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for k, v, p, o, _ in rows]
    got = {r.offset: r.reason for r in D.validate_log(log(spark, "t", rows), "rcpc").collect()}
    assert got == {1: "bad_key", 2: "null_value", 3: "null_value", 4: "bad_json", 5: "missing_tag",
                   6: "wrong_tag", 7: "unknown_field", 8: "bad_value", 9: "null_participant", 11: "bad_json"}
    decoded = {r.offset: r for r in D.decode_requests(log(spark, "t", rows)).collect()}
    assert decoded[10].given_name == "П" and decoded[10].request_key is None


def test_reply_numbers_as_text_and_tombstones(spark):
    import datetime as dt
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    key = b"00000000-0000-0000-0000-00000000000A"
    rows = [(key, reply_value(12), 0, 0, t), (key, b'{"_t":"anr","reservedAppNumber":"34"}', 0, 1, t),
            (key, None, 0, 2, t), (key, b"null", 0, 3, t), (key, b'{"_t":"anr","reservedAppNumber":1.5}', 0, 4, t),
            (key, b'{"_t":"ran"}', 0, 5, t), (key, reply_value(None), 0, 6, t)]
    got = {r.offset: (r.request_key, r.app_number) for r in D.decode_replies(log(spark, "t", rows)).collect()}
    lower = key.decode().lower()
    assert got == {0: (lower, 12), 1: (lower, 34), 6: (lower, None)}
    reasons = {r.offset: r.reason for r in D.validate_log(log(spark, "t", rows), "anr").collect()}
    assert reasons == {4: "bad_value", 5: "wrong_tag"}
