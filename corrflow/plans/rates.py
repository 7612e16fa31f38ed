"""Rate changelog jobs: the current rate table, its history, compaction and publishing.

The rate changelog is keyed by segment code (4-byte big-endian integer). A
null value deletes the key. Lookups follow the record key, never the segment
code inside the message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corrflow.functions import keys as K
from corrflow.functions import wire as W
from corrflow.operators.latest import latest_per_key
from corrflow.plans.decode import ON_ERROR_QUARANTINE, RATE_FIELDS, rate_changelog
from corrflow.schemas import CURRENT_RATE_COLUMNS, LOG_COLUMNS, RECORD_ID, TAG_RATE, TOPIC_RATES


def keyed_rate_changelog(rate_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Valid changelog records with a 4-byte key: entries and deletes, with offsets."""
    return rate_changelog(rate_log, on_error).filter(F.col("segment_key").isNotNull())


def current_rates_from_changelog(changelog: DataFrame) -> DataFrame:
    """Fold a decoded changelog: per segment key the greatest (offset, partition) wins; deletes remove."""
    latest = latest_per_key(changelog.select("segment_key", "offset", "partition", "ts", "is_delete", *RATE_FIELDS),
                            "segment_key", ["offset", "partition"])
    return (latest.filter(~F.col("is_delete"))
                  .select("segment_key", *RATE_FIELDS,
                          F.col("offset").alias("log_offset"), F.col("ts").alias("log_timestamp")))


def current_rates(rate_log: DataFrame, on_error: str = ON_ERROR_QUARANTINE) -> DataFrame:
    """Current rate entry of each segment key."""
    return current_rates_from_changelog(keyed_rate_changelog(rate_log, on_error)).select(*CURRENT_RATE_COLUMNS)


def rate_versions(rate_log: DataFrame) -> DataFrame:
    """Version history per segment key in log order, with the log-time interval of each version.

    The window is partitioned by segment key; the changelog holds one row per
    rate change, not per request, so even the busiest segment is small.
    """
    w = Window.partitionBy("segment_key").orderBy("offset", "partition")
    return (keyed_rate_changelog(rate_log)
            .select("segment_key", F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                    F.col("ts").alias("valid_from"), F.lead("ts").over(w).alias("valid_to"), "is_delete",
                    "customer_segment_code", "id", "rate"))


def compact_rate_log(rate_log: DataFrame) -> DataFrame:
    """Compaction as the message store does it: latest record per raw key, deletes kept, values not decoded."""
    records = rate_log.filter(F.col("key").isNotNull())
    return latest_per_key(records.select(*LOG_COLUMNS), "key", ["offset", "partition"]).select(*LOG_COLUMNS)


def rate_key_mismatch(rate_log: DataFrame) -> DataFrame:
    """Valid non-delete entries whose record key disagrees with the segment code in the message."""
    return (keyed_rate_changelog(rate_log)
            .filter(~F.col("is_delete"))
            .filter(F.col("customer_segment_code").isNull()
                    | (F.col("customer_segment_code") != F.col("segment_key")))
            .select("partition", "offset", "segment_key", "customer_segment_code"))


def normalize_rate_dates(rate_log: DataFrame) -> DataFrame:
    """Validity dates of each tagged rate record in both wire forms, flagging unreadable dates."""
    v = F.col("_v")
    records = (rate_log.select("topic", "partition", "offset", "value")
               .withColumn("_v", W.parse_json_value("value"))
               .filter(W.message_tag(v) == TAG_RATE))

    def present(path: str):
        t = W.json_type(v, path)
        return t.isNotNull() & (t != "VOID")

    out = records.select(
        "topic", "partition", "offset",
        W.wire_date(v, "$.startDate").alias("start_date"),
        W.wire_date(v, "$.endDate").alias("end_date"),
        present("$.startDate").alias("_start_given"),
        present("$.endDate").alias("_end_given"))
    return (out.dropDuplicates(RECORD_ID)
               .select("partition", "offset", "start_date", "end_date",
                       W.date_wire_text("start_date").alias("start_wire"),
                       W.date_wire_text("end_date").alias("end_wire"),
                       (~((F.col("_start_given") & F.col("start_date").isNull())
                          | (F.col("_end_given") & F.col("end_date").isNull()))).alias("dates_ok")))


SHEET_COLUMNS = ["customer_segment_code", "id", "service_code", "rate", "start_date", "end_date"]


def validate_rate_sheet(sheet: DataFrame) -> DataFrame:
    """Faulty distinct sheet rows, one output row per reason that applies."""
    rows = sheet.select(*SHEET_COLUMNS).distinct()
    per_code = Window.partitionBy("customer_segment_code")
    flagged = rows.withColumn("_rows_of_code", F.count(F.lit(1)).over(per_code))
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_segment_code").isNull(), F.lit("null_segment")),
        F.when(F.col("rate").isNull(), F.lit("null_rate")),
        F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
        F.when(F.col("customer_segment_code").isNotNull() & (F.col("_rows_of_code") >= 2),
               F.lit("duplicate_segment"))))
    return (flagged.select("customer_segment_code", "id", "rate", "start_date", "end_date",
                           F.explode(reasons).alias("reason")))


def check_rate_sheet(sheet: DataFrame) -> None:
    """Stop publishing when any sheet row is faulty."""
    faults = validate_rate_sheet(sheet).limit(5).collect()
    if faults:
        raise ValueError(f"rate sheet has faulty rows, for example: {faults}")


def rate_sheet_diff(sheet: DataFrame, current: DataFrame) -> DataFrame:
    """Per segment code: added, changed, unchanged, removed or conflicting, before publishing."""
    rows = sheet.filter(F.col("customer_segment_code").isNotNull()).select(*SHEET_COLUMNS).distinct()
    per_code = (rows.groupBy(F.col("customer_segment_code").alias("segment_code"))
                    .agg(F.count(F.lit(1)).alias("_n"),
                         F.first(F.struct(*[F.col(c) for c in SHEET_COLUMNS[1:]])).alias("_s")))
    cur = current.select(F.col("segment_key").alias("segment_code"),
                         F.struct(*[F.col(c) for c in SHEET_COLUMNS[1:]]).alias("_c"))
    both = per_code.join(cur, "segment_code", "full")
    s, c = F.col("_s"), F.col("_c")
    same = (F.lower(s["id"]).eqNullSafe(F.lower(c["id"])) & s["service_code"].eqNullSafe(c["service_code"])
            & s["rate"].eqNullSafe(c["rate"]) & s["start_date"].eqNullSafe(c["start_date"])
            & s["end_date"].eqNullSafe(c["end_date"]))
    change = (F.when(F.col("_n") >= 2, F.lit("conflict"))
               .when(c.isNull(), F.lit("added"))
               .when(F.col("_n").isNull(), F.lit("removed"))
               .when(same, F.lit("unchanged"))
               .otherwise(F.lit("changed")))
    return both.select("segment_code", change.alias("change"),
                       F.when(F.col("_n") == 1, s["rate"]).alias("sheet_rate"),
                       c["rate"].alias("current_rate"))


def rate_message(sheet: DataFrame) -> DataFrame:
    """Wire struct of a rate entry: fields in message order, dates as [y, m, d]."""
    def date_parts(c):
        return F.when(F.col(c).isNotNull(), F.array(F.year(c), F.month(c), F.dayofmonth(c)))
    return sheet.withColumn("_msg", F.struct(
        F.col("customer_segment_code").alias("customerSegmentCode"),
        F.col("id").alias("id"),
        F.col("service_code").alias("serviceCode"),
        F.col("rate").cast("double").alias("rate"),
        date_parts("start_date").alias("startDate"),
        date_parts("end_date").alias("endDate")))


def publish_rates(sheet: DataFrame, rate_log: DataFrame) -> DataFrame:
    """Changelog records for the sheet's rows with a segment code, continuing the log's offsets.

    A key keeps the partition that already holds its records; a new key goes
    to the partition a hash of its bytes picks. Offsets continue above the
    partition's current maximum, numbered with a window per partition (the
    sheet is a few hundred rows, so these windows are small).
    """
    entries = rate_message(sheet.filter(F.col("customer_segment_code").isNotNull()))
    entries = entries.select(K.encode_int_key("customer_segment_code").alias("key"),
                             W.encode_message(TAG_RATE, F.col("_msg")).alias("value"))
    log = rate_log.select("key", "partition", "offset")
    # One scalar: how many partitions the changelog has, for keys it has never seen.
    partition_count = (log.agg(F.max("partition")).first()[0] or 0) + 1
    home = (log.filter(F.col("key").isNotNull())
               .groupBy("key").agg(F.max_by("partition", "offset").alias("_home")))
    tops = log.groupBy("partition").agg(F.max("offset").alias("_top"))
    placed = (entries.join(home, "key", "left")
                     .withColumn("partition", F.coalesce(
                         F.col("_home"), F.pmod(F.xxhash64("key"), F.lit(partition_count)).cast("int")))
                     .drop("_home"))
    w = Window.partitionBy("partition").orderBy("key", "value")
    return (placed.join(F.broadcast(tops), "partition", "left")
                  .withColumn("offset", F.coalesce(F.col("_top"), F.lit(-1)) + F.row_number().over(w))
                  .select("key", "value", F.lit(TOPIC_RATES).alias("topic"), "partition", "offset"))


def rejected_sheet_rows(sheet: DataFrame) -> DataFrame:
    """Sheet rows that cannot be published: those without a segment code."""
    return sheet.filter(F.col("customer_segment_code").isNull())


# The same results stated in SQL (DuckDB, tables registered as views by name), an independent check.
COMPACT_RATE_LOG_SQL = """
WITH recs AS (SELECT DISTINCT * FROM rate_log WHERE key IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, "partition" DESC) AS rn FROM recs)
SELECT key, value, topic, "partition", "offset", timestamp FROM ranked WHERE rn = 1
"""

VALIDATE_RATE_SHEET_SQL = """
WITH sheet AS (SELECT DISTINCT customer_segment_code, id, service_code, rate, start_date, end_date FROM rate_sheet),
counted AS (SELECT *, count(*) OVER (PARTITION BY customer_segment_code) AS n FROM sheet),
reasons AS (
  SELECT *, 'null_segment' AS reason FROM counted WHERE customer_segment_code IS NULL
  UNION ALL SELECT *, 'null_rate' FROM counted WHERE rate IS NULL
  UNION ALL SELECT *, 'end_before_start' FROM counted WHERE end_date < start_date
  UNION ALL SELECT *, 'duplicate_segment' FROM counted WHERE customer_segment_code IS NOT NULL AND n >= 2)
SELECT customer_segment_code, id, rate, start_date, end_date, reason FROM reasons
"""
