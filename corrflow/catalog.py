"""Ready-to-run queries over a folder of log tables.

Every function here takes a session and a folder holding ``request_log``,
``reply_log``, ``rate_log`` and ``rate_sheet`` as Parquet tables, and returns
the result as a DataFrame without running it. Reports that take "one log"
run over all three logs where their rows carry the topic, and over the
request log otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from corrflow.plans import backlog, corrections, decode, journeys, log_health, profiles, rates, replies, requests, service
from corrflow.schemas import TAG_RATE, TAG_REPLY, TAG_REQUEST
from corrflow.session import apply_defaults
from corrflow.sources.logs import RATE_LOG, RATE_SHEET, REPLY_LOG, REQUEST_LOG, read_log, read_table

LOG_TAGS = [(REQUEST_LOG, TAG_REQUEST), (REPLY_LOG, TAG_REPLY), (RATE_LOG, TAG_RATE)]


def _logs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    apply_defaults(spark)
    return [read_log(spark, tables_dir, n) for n in names]


def _per_log(spark: SparkSession, tables_dir: str, job) -> DataFrame:
    """Run ``job(log, tag)`` on each of the three logs and stack the results."""
    apply_defaults(spark)
    parts = [job(read_log(spark, tables_dir, name), tag) for name, tag in LOG_TAGS]
    return reduce(DataFrame.unionByName, parts)


def _arrivals(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("request_arrivals", "reply_arrivals")]


# The service pipeline -------------------------------------------------------

def credit_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.credit_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def wallclock_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.wallclock_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def recover_late_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.recover_late_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG), *_arrivals(spark, tables_dir))


def arrival_clock_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corrections.arrival_clock_impact(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG), *_arrivals(spark, tables_dir))


def reserve_app_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.reserve_app_numbers(*_logs(spark, tables_dir, REQUEST_LOG))


def current_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.current_rates(*_logs(spark, tables_dir, RATE_LOG))


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.audit_trail(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def correlate_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.correlate_replies(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def lookup_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.lookup_rates_rows(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def request_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.request_timeouts(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def backfill_profiles(spark: SparkSession, tables_dir: str, from_ts: str = "2024-02-01 00:00:00",
                      to_ts: str = "2024-03-01 00:00:00") -> DataFrame:
    return profiles.backfill_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG), from_ts, to_ts)


def current_profile_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.current_profile_per_key(credit_profiles(spark, tables_dir))


# Decoding and the wire format -----------------------------------------------

def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_requests(*_logs(spark, tables_dir, REQUEST_LOG))


def decode_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_replies(*_logs(spark, tables_dir, REPLY_LOG))


def decode_rate_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_rate_changelog(*_logs(spark, tables_dir, RATE_LOG))


def validate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, decode.validate_log)


def encode_tagged_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, service.encode_tagged_log)


def repair_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: service.repair_quarantined(log, tag)[0])


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, log_health.normalize_keys)


def normalize_rate_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.normalize_rate_dates(*_logs(spark, tables_dir, RATE_LOG))


# Log health -----------------------------------------------------------------

def deduplicate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.deduplicate_log(log))


def redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.redelivered_records(log))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.offset_gaps(log))


def consumer_backlog_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = _logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG)
    return reduce(DataFrame.unionByName, map(backlog.backlog_peaks, logs, _arrivals(spark, tables_dir)))


def partition_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.partition_summary(log))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.late_arrivals(log))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return log_health.quarantine_summary([(read_log(spark, tables_dir, n), t) for n, t in LOG_TAGS])


def unknown_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, log_health.unknown_fields)


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.tag_counts(log))


def hot_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.hot_keys(log))


def heavy_hitter_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_log(spark, tables_dir, lambda log, tag: log_health.heavy_hitter_keys_approx(log))


# Rates ----------------------------------------------------------------------

def compact_rate_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.compact_rate_log(*_logs(spark, tables_dir, RATE_LOG))


def rate_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_versions(*_logs(spark, tables_dir, RATE_LOG))


def rate_key_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.rate_key_mismatch(*_logs(spark, tables_dir, RATE_LOG))


def validate_rate_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return rates.validate_rate_sheet(read_table(spark, tables_dir, RATE_SHEET))


def rate_sheet_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return rates.rate_sheet_diff(read_table(spark, tables_dir, RATE_SHEET),
                                 rates.current_rates(read_log(spark, tables_dir, RATE_LOG)))


def publish_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_defaults(spark)
    return rates.publish_rates(read_table(spark, tables_dir, RATE_SHEET), read_log(spark, tables_dir, RATE_LOG))


def asof_rate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.asof_rate_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def rate_drift_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.rate_drift_profiles(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def expired_rate_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.expired_rate_usage(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


# Replies and requests ---------------------------------------------------------

def reply_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.reply_latency_stats(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def reply_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.reply_delay_histogram(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def window_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.window_sensitivity(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def late_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.late_replies(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def orphan_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.orphan_replies(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def multi_reply_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.multi_reply_requests(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def join_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.join_fanout(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def app_number_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.app_number_collisions(*_logs(spark, tables_dir, REPLY_LOG))


def key_reply_health(spark: SparkSession, tables_dir: str, request_key: str | None = None) -> DataFrame:
    """Hourly reply health of one key; by default the busiest request key (such as a monitoring probe)."""
    request_log, reply_log = _logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG)
    if request_key is None:
        request_key = replies.busiest_request_key(request_log)
    return replies.key_reply_health(request_log, reply_log, request_key)


def reply_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.reply_outages(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def reply_delay_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replies.reply_delay_quantiles_approx(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def daily_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.daily_reconciliation(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG, RATE_LOG))


def application_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return service.application_identity_groups(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG))


def requests_per_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.requests_per_phone(*_logs(spark, tables_dir, REQUEST_LOG))


def contact_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.contact_completeness(*_logs(spark, tables_dir, REQUEST_LOG))


def conflicting_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.conflicting_requests(*_logs(spark, tables_dir, REQUEST_LOG))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.key_payload_mismatch(*_logs(spark, tables_dir, REQUEST_LOG))


def hourly_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.hourly_volume_anomalies(*_logs(spark, tables_dir, REQUEST_LOG))


def request_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return requests.request_sample(*_logs(spark, tables_dir, REQUEST_LOG), fraction, seed)


def distinct_keys_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.distinct_keys_daily_approx(*_logs(spark, tables_dir, REQUEST_LOG))


def application_journeys(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return journeys.application_journeys(*_logs(spark, tables_dir, REQUEST_LOG, REPLY_LOG), gap_minutes)


def pseudonymize_requests(spark: SparkSession, tables_dir: str, secret: str = "demo-secret") -> DataFrame:
    """The export for analysts; pass a secret of your own for real data."""
    return requests.pseudonymize_requests(*_logs(spark, tables_dir, REQUEST_LOG), secret)
