"""Streaming jobs across a stop and restart, on small logs built here (names and numbers made up)."""

import os
import tempfile
from corrflow.sources.logs import read_log_stream
from corrflow.streaming.rates import read_current_rates, start_rate_table
from helpers import at, int_key, log, rate_value, reply_value, request_value

KEYS = [f"00000000-0000-0000-0000-0000000000{i:02d}" for i in range(12)]
CLOSE = "ffffffff-ffff-ffff-ffff-ffffffffffff"
HOUR = 3_600_000


def requests_part(spark, lo, hi):
    return log(spark, "q", [(KEYS[i].encode(), request_value(KEYS[i], name=f"N{i}"), 0, i, at(i * 10_000))
                            for i in range(lo, hi)])


def replies_part(spark, lo, hi):
    rows = []
    for i in range(lo, hi):
        if i % 3 == 0:
            continue                                    # no reply: a timeout
        delay = 3000 if i % 3 == 1 else 3001            # on the window edge, or just past it
        rows.append((KEYS[i].encode(), reply_value(1000 + i), 0, i, at(i * 10_000 + delay)))
    return log(spark, "r", rows)


def closing(spark, topic, value, k):
    """A far-future row that moves the watermark past every window; written one file at a time."""
    return log(spark, topic, [(CLOSE.encode(), value, 1, k, at(100 * HOUR + k * HOUR))]).coalesce(1)


def test_rate_table_stream_restart_and_order(spark):
    base = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(base, "in", "rates")
    late_first = [(int_key(1), rate_value(1, 2.0), 0, 5, at(5)), (int_key(2), None, 0, 6, at(6))]
    early_later = [(int_key(1), rate_value(1, 1.0), 0, 1, at(1)), (int_key(2), rate_value(2, 3.0), 0, 2, at(2)),
                   (int_key(3), rate_value(3, 4.0), 0, 3, at(3))]
    log(spark, "t", late_first).coalesce(1).write.parquet(folder, mode="append")

    def run():
        start_rate_table(read_log_stream(spark, os.path.join(base, "in"), "rates", max_files_per_trigger=1),
                         os.path.join(base, "table"), os.path.join(base, "chk")).awaitTermination()

    run()
    log(spark, "t", early_later).coalesce(1).write.parquet(folder, mode="append")
    run()
    got = {r.segment_key: r.rate for r in read_current_rates(spark, os.path.join(base, "table")).collect()}
    assert got == {1: 2.0, 3: 4.0}
    run()
    assert {r.segment_key: r.rate for r in read_current_rates(spark, os.path.join(base, "table")).collect()} == got
