"""Left interval join: pair rows of equal key whose times lie within a window.

A plain equi-join on the key followed by a time filter compares every left
row with every right row of the key. With a hot key (a monitoring probe that
sends one id all day) that is quadratic in the key's rows and lands in one
task. Instead both sides are cut into time buckets: each left row sits in the
bucket of its own time, each right row is copied into every bucket that its
window ``[t - w, t + w]`` touches (one or two buckets when the bucket is
wider than the window). The join then runs on ``(key, bucket)`` plus the
exact time condition, so each candidate pair is compared in exactly one
bucket, a hot key spreads over many buckets, and the shuffle stays balanced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _millis(ts_col: str):
    return F.unix_millis(F.col(ts_col))


def _bucketed(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_time: str, right_time: str,
              window_ms: int, bucket_ms: int | None) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides with their times and buckets, and the condition that joins them."""
    if window_ms < 0:
        raise ValueError("window_ms must be >= 0")
    bucket = int(bucket_ms or max(4 * window_ms, 1000))
    lhs = (left.withColumn("_l_ms", _millis(left_time))
               .withColumn("_l_bucket", F.floor(F.col("_l_ms") / F.lit(bucket))))
    rhs = (right.withColumn("_r_ms", _millis(right_time))
                .withColumn("_r_bucket", F.explode(F.sequence(F.floor((F.col("_r_ms") - F.lit(window_ms)) / F.lit(bucket)),
                                                              F.floor((F.col("_r_ms") + F.lit(window_ms)) / F.lit(bucket))))))
    condition = ((lhs[left_key] == rhs[right_key]) & (lhs["_l_bucket"] == rhs["_r_bucket"])
                 & rhs["_r_ms"].between(lhs["_l_ms"] - F.lit(window_ms), lhs["_l_ms"] + F.lit(window_ms)))
    return lhs, rhs, condition


def interval_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, window_ms: int,
                       bucket_ms: int | None = None, matched_col: str = "matched",
                       delay_col: str | None = None, bucket_col: str | None = None) -> DataFrame:
    """Every left row with every right row of equal key and ``|t_r - t_l| <= window_ms``.

    Left rows without such a partner appear once with null right columns.
    Times compare in whole milliseconds, inclusive at both ends. Column names
    of the two sides must be distinct. Rows whose key is null never match.
    ``matched_col`` is true for pairs; ``delay_col`` (optional) is
    ``t_r - t_l`` in milliseconds, null when unmatched. ``bucket_col``
    (optional) keeps the left row's time bucket: all rows of a left row lie
    together by key and bucket, so grouping by these moves no data.
    """
    lhs, rhs, condition = _bucketed(left, right, left_key, right_key, left_time, right_time, window_ms, bucket_ms)
    joined = lhs.join(rhs.withColumn("_r_mark", F.lit(True)), condition, "left")
    out = joined.withColumn(matched_col, F.coalesce(F.col("_r_mark"), F.lit(False)))
    if delay_col:
        out = out.withColumn(delay_col, F.col("_r_ms") - F.col("_l_ms"))
    if bucket_col:
        out = out.withColumnRenamed("_l_bucket", bucket_col)
    return out.drop("_l_ms", "_r_ms", "_l_bucket", "_r_bucket", "_r_mark")


def interval_anti_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, window_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Left rows without a right row of equal key and ``|t_r - t_l| <= window_ms``; no pairs are built."""
    lhs, rhs, condition = _bucketed(left, right.select(right_key, right_time), left_key, right_key, left_time, right_time,
                                    window_ms, bucket_ms)
    return lhs.join(rhs, condition, "left_anti").select(*left.columns)


def interval_semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       left_time: str, right_time: str, window_ms: int, bucket_ms: int | None = None) -> DataFrame:
    """Left rows with at least one right row of equal key and ``|t_r - t_l| <= window_ms``; no pairs are built."""
    lhs, rhs, condition = _bucketed(left, right.select(right_key, right_time), left_key, right_key, left_time, right_time,
                                    window_ms, bucket_ms)
    return lhs.join(rhs, condition, "left_semi").select(*left.columns)
