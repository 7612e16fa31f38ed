"""Keep the current rate table up to date from the rate changelog stream.

Each micro-batch is folded with the previous snapshot of the table. The
snapshot keeps deletes as tombstones with their offsets, so a record with a
greater offset wins whatever order records arrive in: a late, older entry
cannot resurrect a deleted key. Snapshots are written to a folder named by
the batch id with overwrite, so a retried batch changes nothing; readers
take the newest complete snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corrflow.operators.latest import latest_per_key
from corrflow.plans.decode import RATE_FIELDS
from corrflow.plans.rates import keyed_rate_changelog
from corrflow.schemas import CURRENT_RATE_COLUMNS
from corrflow.session import list_names, path_exists, write_batch_once

SNAPSHOT_COLUMNS = ["segment_key", "offset", "partition", "ts", "is_delete", *RATE_FIELDS]
DONE_MARKER = "_SUCCESS"


def _snapshot_ids(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(int(name.split("=", 1)[1]) for name in list_names(spark, table_dir)
                  if name.startswith("batch_id=") and path_exists(spark, os.path.join(table_dir, name, DONE_MARKER)))


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (optionally older than batch ``before``), tombstones included."""
    ids = [i for i in _snapshot_ids(spark, table_dir) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"batch_id={ids[-1]}"))


def rate_batch_writer(table_dir: str):
    """``foreachBatch`` function folding a batch of changelog records into the next snapshot."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = keyed_rate_changelog(batch).select(*SNAPSHOT_COLUMNS)
        previous = latest_snapshot(spark, table_dir, before=batch_id)
        merged = changes if previous is None else previous.select(*SNAPSHOT_COLUMNS).unionByName(changes)
        snapshot = latest_per_key(merged, "segment_key", ["offset", "partition"]).select(*SNAPSHOT_COLUMNS)
        write_batch_once(snapshot, os.path.join(table_dir, f"batch_id={batch_id}"))
    return write


def start_rate_table(rate_log: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start upserting the changelog stream into the current-rates table."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (rate_log.writeStream.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
            .foreachBatch(rate_batch_writer(table_dir)).start())


def read_current_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rates from the newest snapshot: tombstones removed, columns as the batch fold gives them."""
    snap = latest_snapshot(spark, table_dir)
    if snap is None:
        raise FileNotFoundError(f"no complete rate snapshot under {table_dir}")
    return (snap.filter(~F.col("is_delete"))
                .select("segment_key", *RATE_FIELDS, F.col("offset").alias("log_offset"),
                        F.col("ts").alias("log_timestamp"))
                .select(*CURRENT_RATE_COLUMNS))


