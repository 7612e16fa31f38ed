import os
import tempfile

from corrflow.plans import layers, profiles as P, replies as RP, rates as R
from corrflow.sources.logs import read_log


def test_reports_from_decoded_layer_equal_raw(spark, data_dir):
    d = f"{data_dir}/odd"
    logs = [read_log(spark, d, n) for n in ("request_log", "reply_log", "rate_log")]
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "decoded")
    layers.write_decoded(*logs, out)
    dec = layers.read_decoded(spark, out)
    key = ["request_partition", "request_offset", "reply_partition", "reply_offset", "matched", "rate", "state_name"]
    raw = sorted(map(tuple, P.credit_profiles(*logs).select(*key).collect()), key=repr)
    decoded = P.credit_profiles(dec["requests"], dec["replies"], dec["rate_changelog"]).select(*key).collect()
    assert sorted(map(tuple, decoded), key=repr) == raw
    assert sorted(map(tuple, RP.reply_latency_stats(dec["requests"], dec["replies"]).collect())) == \
        sorted(map(tuple, RP.reply_latency_stats(logs[0], logs[1]).collect()))
    assert sorted(map(tuple, R.current_rates(dec["rate_changelog"]).collect()), key=repr) == \
        sorted(map(tuple, R.current_rates(logs[2]).collect()), key=repr)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0
