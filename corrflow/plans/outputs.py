"""Jobs that write the service's outputs: reservations, profiles, audit trail, quarantine.

The query functions elsewhere return DataFrames; these jobs persist them the
way the service publishes them. Decoded inputs are checkpointed once to the
shared checkpoint folder, so the four outputs reuse one parse of each log and
a lost executor recomputes from the checkpoint, not from the raw logs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corrflow.plans.decode import ON_ERROR_QUARANTINE, quarantine_rows, valid_replies, valid_requests
from corrflow.plans.profiles import (DEFAULT_WINDOW_MS, apply_rate, audit_rows, backfill_profiles,
                                     build_profiles, lookup_rates, pair_requests, profile_message, reservations)
from corrflow.plans.rates import check_rate_sheet, current_rates, publish_rates, rejected_sheet_rows
from corrflow.sources.logs import write_log
from corrflow.schemas import PROFILE_COLUMNS, PROFILE_KEY, TAG_RATE, TAG_REPLY, TAG_REQUEST
from corrflow.session import checkpoint_root, list_names, path_exists, write_batch_once


def run_profile_service(spark: SparkSession, request_log: DataFrame, reply_log: DataFrame, rate_log: DataFrame,
                        out_dir: str, window_ms: int = DEFAULT_WINDOW_MS,
                        on_error: str = ON_ERROR_QUARANTINE) -> dict:
    """Write reservations, profiles (tagged JSON by lower-case key), audit rows and quarantine; return counts."""
    checkpoint_root(spark)
    requests = valid_requests(request_log, on_error).checkpoint()
    replies = valid_replies(reply_log, on_error).checkpoint()
    # In fail mode all three logs are read to the end before anything is written.
    rates = current_rates(rate_log, on_error).checkpoint()

    # Writes refuse an existing folder: the caller names a fresh output folder for each run.
    reservations(requests).write.mode("errorifexists").parquet(os.path.join(out_dir, "reservations"))

    pairs = pair_requests(requests, replies, window_ms, extra=("given_name",)).checkpoint()
    profiles = apply_rate(lookup_rates(build_profiles(pairs), rates))
    profile_message(profiles).write.mode("errorifexists").parquet(os.path.join(out_dir, "profiles"))

    stage_counts = Observation("audit")
    audit = audit_rows(requests, pairs).observe(
        stage_counts, *[F.count_if(F.col("stage") == s).alias(s) for s in ("accepted", "transformed", "processed")])
    audit.write.mode("errorifexists").parquet(os.path.join(out_dir, "audit"))

    if on_error == ON_ERROR_QUARANTINE:
        rejected = (quarantine_rows(request_log, TAG_REQUEST).unionByName(quarantine_rows(reply_log, TAG_REPLY))
                    .unionByName(quarantine_rows(rate_log, TAG_RATE)))
        rejected.write.mode("errorifexists").parquet(os.path.join(out_dir, "quarantine"))
    return dict(stage_counts.get)


def replace_profile_range(spark: SparkSession, table_dir: str, request_log: DataFrame, reply_log: DataFrame,
                          rate_log: DataFrame, from_ts, to_ts, window_ms: int = DEFAULT_WINDOW_MS) -> None:
    """Recompute the profiles of ``[from_ts, to_ts)`` and replace exactly those rows in a profile table.

    The table is partitioned by request date. Only the dates the range
    touches are rewritten (dynamic partition overwrite); rows of those dates
    outside the range are kept. Kept rows are checkpointed before the write
    so the job never reads the files it is replacing. A date left without any
    profile keeps an empty partition.
    """
    checkpoint_root(spark)
    fresh = (backfill_profiles(request_log, reply_log, rate_log, from_ts, to_ts, window_ms)
             .withColumn("request_date", F.to_date("request_ts")))
    lo, hi = F.lit(from_ts).cast("timestamp"), F.lit(to_ts).cast("timestamp")
    days = F.col("request_date").between(F.to_date(lo), F.to_date(hi))
    combined, emptied = fresh, []
    if path_exists(spark, table_dir):
        existing = spark.read.parquet(table_dir)
        kept = (existing.filter(days)
                        .filter((F.col("request_ts") < lo) | (F.col("request_ts") >= hi))
                        .select(*PROFILE_COLUMNS, "request_date").checkpoint())
        combined = fresh.unionByName(kept).checkpoint()
        # Overwriting by partition leaves dates alone that have no rows now; there are no more than the calendar has.
        emptied = [r["request_date"] for r in existing.filter(days).select("request_date").distinct()
                   .join(combined.select("request_date").distinct(), "request_date", "left_anti").collect()]
    for date in emptied:
        combined.drop("request_date").limit(0).write.mode("overwrite").parquet(os.path.join(table_dir, f"request_date={date}"))
    (combined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("request_date").parquet(table_dir))


def merge_profiles(spark: SparkSession, table_dir: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge newly emitted profiles into the latest-profile-per-key table; returns the new version.

    The table keeps the ids of all merged profiles beside the current rows, so
    merging the same profiles again changes nothing. Versions are folders
    ``v=<n>`` written with overwrite; readers take the highest complete one.
    """
    checkpoint_root(spark)
    previous = _latest_version(spark, table_dir, below=version)
    ids = batch.select(*PROFILE_KEY).distinct()
    if previous is not None:
        seen = spark.read.parquet(os.path.join(table_dir, f"v={previous}", "ids"))
        fresh_ids = ids.join(seen, _all([ids[c].eqNullSafe(seen[c]) for c in PROFILE_KEY]), "left_anti")
        current = spark.read.parquet(os.path.join(table_dir, f"v={previous}", "current"))
    else:
        seen, fresh_ids, current = None, ids, None
    fresh = batch.join(fresh_ids, _all([batch[c].eqNullSafe(fresh_ids[c]) for c in PROFILE_KEY]), "left_semi")
    order = ["request_ts", "request_partition", "request_offset", "matched", "reply_ts", "reply_partition",
             "reply_offset"]
    new_rows = fresh.select(*PROFILE_COLUMNS, F.lit(1).cast("bigint").alias("profile_count"))
    union = new_rows if current is None else current.unionByName(new_rows)
    merged = (union.groupBy("request_key")
                   .agg(F.max_by(F.struct(*[F.col(c) for c in PROFILE_COLUMNS]),
                                 F.struct(*[F.col(c) for c in order])).alias("_w"),
                        F.sum("profile_count").alias("profile_count"))
                   .select(*[F.col("_w")[c].alias(c) for c in PROFILE_COLUMNS], "profile_count"))
    target = os.path.join(table_dir, f"v={version}")
    all_ids = fresh_ids if seen is None else seen.unionByName(fresh_ids)
    # A version is complete once its ids are written; a complete version is never rewritten.
    if not path_exists(spark, os.path.join(target, "ids", "_SUCCESS")):
        write_batch_once(merged, os.path.join(target, "current"))
        write_batch_once(all_ids, os.path.join(target, "ids"))
    return spark.read.parquet(os.path.join(target, "current"))


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _latest_version(spark: SparkSession, table_dir: str, below: int) -> int | None:
    versions = [int(name[2:]) for name in list_names(spark, table_dir)
                if name.startswith("v=") and path_exists(spark, os.path.join(table_dir, name, "ids", "_SUCCESS"))]
    versions = [v for v in versions if v < below]
    return max(versions) if versions else None


def publish_rate_sheet(sheet: DataFrame, rate_log: DataFrame, changelog_dir: str,
                       stop_on_fault: bool = False) -> DataFrame:
    """Append the sheet's rate entries to a Parquet changelog; return the rows rejected for a null code.

    With ``stop_on_fault`` any faulty sheet row (see ``validate_rate_sheet``)
    stops the job before anything is written. Records get the current time as
    their timestamp, as a producer would stamp them.
    """
    if stop_on_fault:
        check_rate_sheet(sheet)
    records = publish_rates(sheet, rate_log).withColumn("timestamp", F.current_timestamp())
    write_log(records, changelog_dir, mode="append")
    return rejected_sheet_rows(sheet)
