"""Late records: their loss in a live run and its recovery; odd forms of the wire format. All messages are made up for the tests."""

import json

from pyspark.sql import functions as F

from corrflow.functions import wire as W
from corrflow.plans import requests, service
from corrflow.plans.decode import validate_log
from corrflow.plans.profiles import credit_profiles, reserve_app_numbers
from corrflow.plans.rates import current_rates
from helpers import at, log, reply_value, request_value

IDS = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(8)]
HOUR = 3_600_000


def test_only_one_json_value_and_exact_keys_are_valid(spark):
    good = request_value(IDS[0])
    values = [good, b" " + good + b"\n", good + b" trailing", good + good, good + b"," + good, b"", b"null"]
    rows = [(IDS[0].encode(), v, 0, i, at(i)) for i, v in enumerate(values)] + [(IDS[0].encode() + b"\n", good, 0, 50, at(50))]
    got = {r.offset: r.reason for r in validate_log(log(spark, "q", rows), "rcpc").collect()}
    assert got == {2: "bad_json", 3: "bad_json", 4: "bad_json", 5: "bad_json", 6: "null_value", 50: "bad_key"}
    assert spark.range(1).select(F.lit("12\n").rlike(W.INTEGER_TEXT)).first()[0] is False


def test_encoding_keeps_null_objects_and_deletes(spark):
    value = {"_t": "rcpc", "appSequence": None, "participant": {"surname": "A\"b", "name": None, "patronymic": None, "contact": None}}
    q = log(spark, "q", [(IDS[0].encode(), json.dumps(value).encode(), 0, 0, at(0))])
    assert json.loads(service.encode_tagged_log(q, "rcpc").first().value) == value
    r = log(spark, "r", [(IDS[0].encode(), None, 0, 0, at(0)), (IDS[0].encode(), b"null", 0, 1, at(0)), (IDS[0].encode(), reply_value(None), 0, 2, at(0))])
    assert {x.offset: x.value for x in service.encode_tagged_log(r, "anr").collect()} == {0: None, 1: None, 2: b'{"_t":"anr","reservedAppNumber":null}'}


def test_blank_contact_fields_are_not_filled(spark):
    person = {"surname": "x", "name": "y", "patronymic": " ", "contact": {"typeCode": "full", "phoneNumber": None, "email": "\t"}}
    q = log(spark, "q", [(None, request_value(None, participant=person), 0, 0, at(0))])
    row = requests.contact_completeness(q).first()
    assert (row.requests, row.with_email, row.with_patronymic) == (1, 0, 0)
