import os
import tempfile

import pytest
from pyspark.sql import functions as F

from corrflow.plans import outputs as O
from corrflow.plans import profiles as P
from corrflow.schemas import PROFILE_KEY
from corrflow.sources.logs import read_log
from helpers import at, int_key, log, rate_value, reply_value, request_value


def _logs(spark, d):
    return [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]


def test_service_job_writes_all_outputs(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="run-")
    counts = O.run_profile_service(spark, *_logs(spark, d), out)
    reservations = spark.read.parquet(os.path.join(out, "reservations"))
    profiles = spark.read.parquet(os.path.join(out, "profiles"))
    assert counts["accepted"] == counts["transformed"] == reservations.count()
    assert counts["processed"] == profiles.count() == P.credit_profiles(*_logs(spark, d)).count()
    row = profiles.filter("matched").first()
    assert bytes(row.key).decode() == row.request_key
    assert bytes(row.value).decode().startswith('{"_t":"cpcr","status":"SUCCESS","actualTimestamp":')
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_backfill_replaces_only_its_range(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "profiles")
    logs = _logs(spark, d)
    O.replace_profile_range(spark, table, *logs, "1969-01-01", "2030-01-01")
    whole = spark.read.parquet(table).count()
    O.replace_profile_range(spark, table, *logs, "2024-02-10 12:00:00", "2024-02-20 06:00:00")
    again = spark.read.parquet(table)
    assert again.count() == whole
    assert again.select(*PROFILE_KEY).distinct().count() == whole


def test_merge_is_idempotent(spark, data_dir):
    d = f"{data_dir}/sf0.001"
    table = os.path.join(tempfile.mkdtemp(prefix="run-"), "latest")
    profiles = P.credit_profiles(*_logs(spark, d))
    first_half = profiles.filter(F.col("request_ts") < "2024-02-15")
    O.merge_profiles(spark, table, first_half, 1)
    O.merge_profiles(spark, table, profiles, 2)
    merged = O.merge_profiles(spark, table, profiles, 3)
    expected = P.current_profile_per_key(profiles)
    cols = ["request_key", "request_partition", "request_offset", "reply_offset", "profile_count"]
    assert sorted(map(tuple, merged.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, expected.select(*cols).collect()), key=repr)


def test_fail_mode_writes_nothing_when_any_log_has_a_bad_record(spark, tmp_path):
    # Made-up messages; one is broken on purpose.
    key = b"00000000-0000-0000-0000-00000000000c"
    good = [log(spark, "q", [(key, request_value(key.decode()), 0, 0, at(0))]), log(spark, "r", [(key, reply_value(1), 0, 0, at(5))]),
            log(spark, "s", [(int_key(1), rate_value(1, 4.8), 0, 0, at(0))])]
    for i, name in enumerate("qrs"):
        logs = [part.unionAll(log(spark, name, [(None, b"{oops", 0, 9, at(9))])) if i == k else part for k, part in enumerate(good)]
        with pytest.raises(Exception, match=f"rejected record {name}/0@9"):
            O.run_profile_service(spark, *logs, f"{tmp_path}/{name}", on_error="fail")
        assert not os.path.exists(f"{tmp_path}/{name}")


def test_backfill_clears_days_without_profiles(spark, tmp_path):
    keys = [f"00000000-0000-0000-0000-00000000000{i}" for i in range(3)]
    days = [0, 24 * 3_600_000, 48 * 3_600_000]
    requests = log(spark, "q", [(k.encode(), request_value(k), 0, i, at(days[i])) for i, k in enumerate(keys)])
    rest = [log(spark, "r", []), log(spark, "s", [(int_key(1), rate_value(1, 4.8), 0, 0, at(0))])]
    table = f"{tmp_path}/profiles"
    O.replace_profile_range(spark, table, requests, *rest, "2024-01-01", "2024-02-01")
    O.replace_profile_range(spark, table, requests.filter("offset <> 1"), *rest, "2024-01-06", "2024-01-07")
    left = spark.read.parquet(table)
    assert sorted(r.request_offset for r in left.collect()) == [0, 2] and left.filter("request_date = date'2024-01-06'").isEmpty()
