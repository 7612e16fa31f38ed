import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from corrflow.plans import decode as D
from corrflow.plans import service as S
from corrflow.sources.logs import read_log
from helpers import at, log

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
KEY = "00000000-0000-0000-0000-00000000000b"


def test_request_encoding_round_trips(spark, data_dir):
    d = f"{data_dir}/odd"
    request_log = read_log(spark, d, "request_log")
    encoded = S.encode_tagged_log(request_log, "rcpc")
    as_log = (encoded.join(request_log.select("topic", "partition", "offset", "key", "timestamp").distinct(),
                           ["topic", "partition", "offset"])
                     .select("key", "value", "topic", "partition", "offset", "timestamp"))
    again = D.decode_requests(as_log).collect()
    original = D.decode_requests(request_log).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, original), key=repr)


def test_escaped_and_raw_text_encode_alike(spark):
    # Made-up names written once raw and once with JSON escapes.
    raw = json.dumps({"_t": "rcpc", "appSequence": KEY, "participant": {"surname": "Ёж\t\"x\"", "name": "Иван"}},
                     ensure_ascii=False).encode()
    escaped = json.dumps({"_t": "rcpc", "appSequence": KEY, "participant": {"surname": "Ёж\t\"x\"", "name": "Иван"}},
                         ensure_ascii=True, indent=2).encode()
    rows = [(KEY.encode(), raw, 0, 0, T), (KEY.encode(), escaped, 0, 1, T)]
    values = [bytes(r.value) for r in S.encode_tagged_log(log(spark, "t", rows), "rcpc").orderBy("offset").collect()]
    assert values[0] == values[1]
    text = values[0].decode()
    assert text.startswith('{"_t":"rcpc","appSequence":"00000000-0000-0000-0000-00000000000b","participant":')
    assert '"surname":"Ёж\\t\\"x\\""' in text and '"patronymic":null' in text and " " not in text.replace("Ёж", "")


def test_rate_and_reply_encoding(spark):
    rows = [(b"\x00\x00\x00\x01", b'{"_t":"irbcsc","customerSegmentCode":"1","rate":"1.5","startDate":"2024-01-05"}',
             0, 0, T), (b"\x00\x00\x00\x01", None, 0, 1, T)]
    enc = {r.offset: r.value for r in S.encode_tagged_log(log(spark, "t", rows), "irbcsc").collect()}
    assert bytes(enc[0]).decode() == ('{"_t":"irbcsc","customerSegmentCode":1,"id":null,"serviceCode":null,'
                                      '"rate":1.5,"startDate":[2024,1,5],"endDate":null}')
    assert enc[1] is None
    replies = [(KEY.encode(), b'{"_t":"anr","reservedAppNumber":"42"}', 0, 0, T)]
    enc = S.encode_tagged_log(log(spark, "t", replies), "anr").first()
    assert bytes(enc.value).decode() == '{"_t":"anr","reservedAppNumber":42}'


def test_fail_mode_stops_at_a_bad_record(spark):
    rows = [(KEY.encode(), b'{"_t":"rcpc","participant":{}}', 0, 0, T), (KEY.encode(), b"{oops", 0, 1, T)]
    with pytest.raises(Exception, match="rejected record"):
        D.decode_requests(log(spark, "t", rows), on_error="fail").collect()
    assert D.decode_requests(log(spark, "t", rows[:1]), on_error="fail").count() == 1
