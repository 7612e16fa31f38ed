import datetime as dt

import duckdb

from corrflow import catalog
from corrflow.plans import rates as R
from helpers import at, log

ORACLES = {
           "compact_rate_log": R.COMPACT_RATE_LOG_SQL,
           
           "validate_rate_sheet": R.VALIDATE_RATE_SHEET_SQL}


def _plain(rows):
    def value(v):
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, dt.datetime) and v.tzinfo:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return sorted((tuple(value(v) for v in r) for r in rows), key=repr)


def test_queries_equal_their_sql(spark, data_dir):
    d = f"{data_dir}/odd"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("request_log", "reply_log", "rate_log", "rate_sheet"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{d}/{name}.parquet')")
    for name, sql in ORACLES.items():
        got = getattr(catalog, name)(spark, d).collect()
        assert _plain(got) == _plain(con.sql(sql).fetchall()), name
