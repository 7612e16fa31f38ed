"""Request analytics: contact data, repeated applicants, conflicting ids, volumes and samples."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from corrflow.plans.decode import REQUEST_FIELDS, valid_requests

HOUR_MS = 3_600_000
DAY_HOURS = 24


def phone_key(phone) -> "F.Column":
    """Digits of a phone number in order; an 11-digit number starting with 8 gets 7 instead."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    national = (F.length(digits) == 11) & digits.startswith("8")
    return F.when(national, F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)


def requests_per_phone(request_log: DataFrame) -> DataFrame:
    """Phone numbers used under two or more request ids, after normalizing their format."""
    requests = valid_requests(request_log).withColumn("phone_key", phone_key(F.col("phone_number")))
    usable = requests.filter(F.col("phone_key").isNotNull() & (F.length("phone_key") > 0))
    return (usable.groupBy("phone_key")
                  .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("request_key").alias("distinct_keys"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
                  .filter(F.col("distinct_keys") >= 2))


def contact_completeness(request_log: DataFrame) -> DataFrame:
    """Daily share of valid requests with an email, a patronymic and each kind of contact type."""
    def filled(c):
        return F.coalesce(F.col(c).rlike(r"(?U)\S"), F.lit(False))
    return (valid_requests(request_log)
            .groupBy(F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(filled("email")).alias("with_email"),
                 F.count_if(filled("patronymic")).alias("with_patronymic"),
                 F.count_if(F.col("type_code") == "full").alias("type_full"),
                 F.count_if(F.col("type_code").isNotNull() & (F.col("type_code") != "full")).alias("type_other"),
                 F.count_if(F.col("type_code").isNull()).alias("type_null")))


def conflicting_requests(request_log: DataFrame) -> DataFrame:
    """Request ids sent two or more times with different decoded content."""
    requests = valid_requests(request_log).filter(F.col("request_key").isNotNull())
    content = F.struct(*[F.col(c) for c in REQUEST_FIELDS])
    per_variant = (requests.groupBy("request_key", content.alias("_content"))
                           .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"), F.max("ts").alias("_last")))
    return (per_variant.groupBy("request_key")
                       .agg(F.sum("_n").cast("bigint").alias("records"), F.count(F.lit(1)).alias("variants"),
                            F.min("_first").alias("first_ts"), F.max("_last").alias("last_ts"))
                       .filter(F.col("variants") >= 2))


def key_payload_mismatch(request_log: DataFrame) -> DataFrame:
    """Valid keyed requests whose key differs from the appSequence inside the message."""
    requests = valid_requests(request_log).filter(F.col("request_key").isNotNull())
    differs = F.col("app_sequence").isNull() | (F.lower("app_sequence") != F.col("request_key"))
    return requests.filter(differs).select("partition", "offset", "request_key", "app_sequence")


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    """Unicode normalization form C, which Spark has no function for."""
    return text.str.normalize("NFC")


def pseudonymize_requests(request_log: DataFrame, secret: str) -> DataFrame:
    """Valid requests with personal data replaced by tokens that are equal for equal people.

    A token is the SHA-256 of ``secret``, a colon and the text in one form:
    composed letters, no outer white space, lower case; for phone numbers
    their digits. Null and empty texts have no token.
    """
    def token(form):
        return F.when(F.length(form) > 0, F.sha2(F.concat(F.lit(f"{secret}:"), form), 256))

    def plain(name):
        return F.lower(F.regexp_replace(_composed(F.col(name)), r"(?U)^\s+|\s+\z", ""))
    return valid_requests(request_log).select(
        "partition", "offset", "ts", "request_key", "type_code",
        *[token(plain(name)).alias(f"{name}_token") for name in ("surname", "given_name", "patronymic")],
        token(phone_key(F.col("phone_number"))).alias("phone_token"), token(plain("email")).alias("email_token"))


def hourly_counts(request_log: DataFrame) -> DataFrame:
    """Valid request records per UTC hour, zero-filled from the first to the last busy hour."""
    counts = (valid_requests(request_log)
              .groupBy(F.floor(F.unix_millis("ts") / HOUR_MS).alias("_hour"))
              .agg(F.count(F.lit(1)).alias("requests")))
    span = counts.agg(F.min("_hour").alias("_lo"), F.max("_hour").alias("_hi"))
    hours = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_hour"))
    return hours.join(counts, "_hour", "left").select("_hour", F.coalesce("requests", F.lit(0)).alias("requests"))


def hourly_volume_anomalies(request_log: DataFrame, days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Hours whose request count departs from the same hour on the previous ``days`` days.

    Each hour's count is sent to the ``days`` later hours that use it as a
    baseline and aggregated there, so no window runs over the whole series.
    """
    counts = hourly_counts(request_log)
    sent = counts.select(F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_k"), "_hour", "requests")
    baseline = (sent.select((F.col("_hour") + F.col("_k") * DAY_HOURS).alias("_hour"), F.col("requests").alias("_c"))
                    .groupBy("_hour")
                    .agg(F.count(F.lit(1)).alias("_n"), F.avg("_c").alias("baseline_mean"),
                         F.stddev_pop("_c").alias("baseline_sd")))
    # The series is dense, so an hour gets all ``days`` baseline values exactly
    # when the hour ``days`` days earlier lies inside the series.
    joined = counts.join(baseline, "_hour").filter(F.col("_n") == days)
    high = F.col("requests") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")
    low = F.col("requests") < F.col("baseline_mean") - sigmas * F.col("baseline_sd")
    direction = F.when(high, F.lit("high")).when(low, F.lit("low"))
    return (joined.select(F.timestamp_millis(F.col("_hour") * HOUR_MS).alias("hour_start"),
                          F.col("requests").cast("bigint").alias("requests"), "baseline_mean", "baseline_sd",
                          direction.alias("direction"))
                  .filter(F.col("direction").isNotNull()))


def request_sample(request_log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli sample of valid request records.

    Membership is a hash of the record id and the seed, so it does not depend
    on how the input happens to be partitioned.
    """
    unit = (F.pmod(F.xxhash64("partition", "offset", F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53))
    return (valid_requests(request_log).filter(unit < fraction)
            .select("partition", "offset", "ts", "request_key"))


def distinct_keys_daily_approx(request_log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct request ids per day from mergeable HyperLogLog sketches."""
    keyed = valid_requests(request_log).filter(F.col("request_key").isNotNull())
    return (keyed.groupBy(F.to_date("ts").alias("day"))
                 .agg(F.hll_sketch_estimate(F.hll_sketch_agg("request_key", lg_config_k)).cast("double")
                      .alias("distinct_keys")))
