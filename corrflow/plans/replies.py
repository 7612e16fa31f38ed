"""Reply analytics: service levels of the application-number service and the join window.

All figures derive from the windowed pairing of requests and replies. Reports
that only count pairs join the times at which a key has records, with the
number of records at each, and multiply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corrflow.operators.interval_join import interval_left_join
from corrflow.operators.lookup import DEFAULT_BROADCAST_ROWS
from corrflow.operators.next_event import events_around
from corrflow.plans.decode import valid_replies, valid_requests
from corrflow.plans.profiles import DEFAULT_WINDOW_MS, pair_requests, reply_side, request_side
from corrflow.session import checkpoint_root

REQUEST_ID = ["request_partition", "request_offset"]
HOUR_MS = 3_600_000


def correlated(request_log: DataFrame, reply_log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    return pair_requests(valid_requests(request_log), valid_replies(reply_log), window_ms)


def counted_pairs(requests: DataFrame, replies: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """Request and reply times that pair up, with the number of ``requests`` and ``replies`` at each.

    Records of one key and millisecond count as one row, so a key with very
    many records gives no more pairs than there are milliseconds in a window.
    Times without a reply appear once, with null reply columns.
    """
    def moment(c):
        return F.timestamp_millis(F.unix_millis(c)).alias(c)
    sent = request_side(requests).groupBy("request_key", moment("request_ts")).agg(F.count("*").alias("requests"))
    received = (reply_side(replies).groupBy("reply_key", moment("reply_ts"))
                .agg(F.count("*").alias("replies"), F.count_if(F.col("app_number").isNull()).alias("null_numbers")))
    return interval_left_join(sent, received, "request_key", "reply_key", "request_ts", "reply_ts", window_ms, delay_col="delay_ms")


def per_moment(pairs: DataFrame) -> DataFrame:
    """One row per key and request time: its requests, and the replies and delays that each of them has."""
    return (pairs.groupBy("request_key", "request_ts")
                 .agg(F.first("requests").alias("requests"), F.coalesce(F.sum("replies"), F.lit(0)).alias("replies"),
                      F.coalesce(F.sum("null_numbers"), F.lit(0)).alias("null_numbers"),
                      F.min("delay_ms").alias("min_delay"), F.max("delay_ms").alias("max_delay"),
                      F.sum(F.col("delay_ms") * F.col("replies")).alias("sum_delay"), F.max(F.abs("delay_ms")).alias("max_abs_delay")))


def _requests_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("requests")).otherwise(0))


def reply_latency_stats(request_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Daily requests, matched, timeouts, pairs, null numbers and delay statistics."""
    moments = per_moment(counted_pairs(valid_requests(request_log), valid_replies(reply_log)))
    daily = (moments.groupBy(F.to_date("request_ts").alias("day"))
                    .agg(F.sum("requests").alias("requests"), _requests_if(F.col("replies") > 0).alias("matched"),
                         F.sum(F.col("requests") * F.col("replies")).alias("pairs"),
                         F.sum(F.col("requests") * F.col("null_numbers")).alias("null_numbers"),
                         F.min("min_delay").alias("min_delay_ms"), F.max("max_delay").alias("max_delay_ms"),
                         F.sum(F.col("requests") * F.col("sum_delay")).alias("_sum_delay")))
    return daily.select("day", "requests", "matched", (F.col("requests") - F.col("matched")).alias("timeouts"),
                        "pairs", "null_numbers", "min_delay_ms", "max_delay_ms",
                        F.when(F.col("pairs") > 0, F.col("_sum_delay") / F.col("pairs")).alias("avg_delay_ms"))


def reply_delay_histogram(request_log: DataFrame, reply_log: DataFrame, window_ms: int = 60_000,
                          bucket_ms: int = 250) -> DataFrame:
    """Pairs and distinct requests per delay bucket, inside and well beyond the service's window."""
    pairs = counted_pairs(valid_requests(request_log), valid_replies(reply_log), window_ms).filter(F.col("matched"))
    bucket = (F.floor(F.col("delay_ms") / bucket_ms) * bucket_ms).cast("bigint").alias("bucket_start_ms")
    per_bucket = (pairs.groupBy(bucket, "request_key", "request_ts")
                       .agg(F.first("requests").alias("requests"), F.sum("replies").alias("replies")))
    return per_bucket.groupBy("bucket_start_ms").agg(F.sum(F.col("requests") * F.col("replies")).alias("pairs"),
                                                     F.sum("requests").alias("requests"))


SENSITIVITY_WINDOWS_MS = [500, 1000, 2000, 3000, 5000, 10000, 30000]


def window_sensitivity(request_log: DataFrame, reply_log: DataFrame,
                       windows_ms: list[int] = SENSITIVITY_WINDOWS_MS) -> DataFrame:
    """Matched requests, timeouts and pairs for each join window, from one join at the widest window."""
    pairs = counted_pairs(valid_requests(request_log), valid_replies(reply_log), max(windows_ms))
    counts = [F.sum(F.when(F.abs("delay_ms") <= w, F.col("replies")).otherwise(0)).alias(f"p{w}") for w in windows_ms]
    moments = pairs.groupBy("request_key", "request_ts").agg(F.first("requests").alias("requests"), *counts)
    zero = F.lit(0).cast("bigint")
    totals = moments.agg(F.coalesce(F.sum("requests"), zero).alias("_all"),
                         *[F.coalesce(_requests_if(F.col(f"p{w}") > 0), zero).alias(f"m{w}") for w in windows_ms],
                         *[F.sum(F.col("requests") * F.col(f"p{w}")).alias(f"s{w}") for w in windows_ms]).withColumnRenamed("_all", "requests")
    rows = F.explode(F.array(*[F.struct(F.lit(w).alias("window_ms"), F.col(f"m{w}").alias("matched"),
                                        F.coalesce(F.col(f"s{w}"), F.lit(0)).cast("bigint").alias("pairs"))
                               for w in windows_ms]))
    return (totals.select("requests", rows.alias("r"))
                  .select(F.col("r.window_ms").cast("int").alias("window_ms"), F.col("r.matched").alias("matched"),
                          (F.col("requests") - F.col("r.matched")).alias("timeouts"), F.col("r.pairs").alias("pairs")))


def late_replies(request_log: DataFrame, reply_log: DataFrame, window_ms: int = DEFAULT_WINDOW_MS) -> DataFrame:
    """For timed-out requests, the first reply of the key after the window closed."""
    requests, replies = request_side(valid_requests(request_log)), reply_side(valid_replies(reply_log))
    probes = requests.select(F.col("request_key").alias("key"), (F.unix_millis("request_ts") + window_ms).alias("at"),
                             F.struct("request_key", *REQUEST_ID, "request_ts").alias("probe"))
    events = replies.select(F.col("reply_key").alias("key"), F.unix_millis("reply_ts").alias("at"),
                            F.struct("reply_ts", "reply_partition", "reply_offset", "app_number").alias("event"))
    sent_ms = F.unix_millis("probe.request_ts")
    unanswered = F.col("before").isNull() | (F.col("before") < sent_ms - window_ms)
    return (events_around(probes, events).filter(unanswered & F.col("after").isNotNull())
            .select("probe.*", "after.reply_partition", "after.reply_offset", "after.reply_ts",
                    (F.unix_millis("after.reply_ts") - sent_ms).alias("late_by_ms"), "after.app_number"))


def orphan_replies(request_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Valid keyed replies whose key belongs to no valid request at any time."""
    keys = valid_requests(request_log).filter(F.col("request_key").isNotNull()).select("request_key").distinct()
    replies = valid_replies(reply_log).filter(F.col("request_key").isNotNull())
    return (replies.join(keys, "request_key", "left_anti")
                   .select(F.col("partition").alias("reply_partition"), F.col("offset").alias("reply_offset"),
                           "request_key", F.col("ts").alias("reply_ts"), "app_number"))


def multi_reply_requests(request_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Requests that matched two or more replies within the window."""
    pairs = correlated(request_log, reply_log).filter(F.col("matched"))
    return (pairs.groupBy("request_key", *REQUEST_ID, "request_ts")
                 .agg(F.count(F.lit(1)).alias("reply_count"),
                      F.count_distinct("app_number").alias("distinct_numbers"),
                      F.sort_array(F.collect_set("app_number")).alias("numbers"))
                 .filter(F.col("reply_count") >= 2))


def join_fanout(request_log: DataFrame, reply_log: DataFrame, top: int = 100) -> DataFrame:
    """Top request keys by rows produced in the windowed join, with their request and reply counts."""
    requests = valid_requests(request_log)
    replies = valid_replies(reply_log)
    moments = per_moment(counted_pairs(requests, replies))
    rep = (replies.filter(F.col("request_key").isNotNull())
                  .groupBy("request_key").agg(F.count(F.lit(1)).alias("replies")))
    rows = moments.groupBy("request_key").agg(F.sum("requests").alias("requests"),
                                              F.sum(F.col("requests") * F.greatest("replies", F.lit(1))).alias("join_rows"))
    per_key = (rows.join(rep, "request_key", "left")
                  .select("request_key", "requests", F.coalesce("replies", F.lit(0)).alias("replies"), "join_rows"))
    best = per_key.orderBy(F.col("join_rows").desc(), F.col("request_key").asc()).limit(top)
    # The ranking window runs over the ``top`` rows that survive the limit.
    rank = F.row_number().over(Window.orderBy(F.col("join_rows").desc(), F.col("request_key").asc()))
    return best.select(rank.cast("int").alias("rank"), "request_key", "requests", "replies", "join_rows")


def app_number_collisions(reply_log: DataFrame) -> DataFrame:
    """Application numbers handed out for two or more request ids."""
    replies = valid_replies(reply_log).filter(F.col("request_key").isNotNull() & F.col("app_number").isNotNull())
    per_pair = replies.select("app_number", "request_key").distinct()
    return (per_pair.groupBy("app_number")
                    .agg(F.count(F.lit(1)).alias("key_count"), F.sort_array(F.collect_list("request_key")).alias("keys"))
                    .filter(F.col("key_count") >= 2))


def busiest_request_key(request_log: DataFrame) -> str | None:
    """The request key with the most valid request records (one value brought to the driver)."""
    top = (valid_requests(request_log).filter(F.col("request_key").isNotNull())
           .groupBy("request_key").agg(F.count(F.lit(1)).alias("_n"))
           .orderBy(F.col("_n").desc(), F.col("request_key")).limit(1).collect())
    return top[0]["request_key"] if top else None


def key_reply_health(request_log: DataFrame, reply_log: DataFrame, request_key: str) -> DataFrame:
    """Hourly requests, answers, timeouts, pairs and worst delay of one request key."""
    key = (request_key or "").lower()
    requests = valid_requests(request_log).filter(F.col("request_key") == key)
    replies = valid_replies(reply_log).filter(F.col("request_key") == key)
    moments = per_moment(counted_pairs(requests, replies))
    hourly = (moments.groupBy(F.date_trunc("hour", "request_ts").alias("hour_start"))
                     .agg(F.sum("requests").alias("requests"), _requests_if(F.col("replies") > 0).alias("answered"),
                          F.sum(F.col("requests") * F.col("replies")).alias("pairs"), F.max("max_abs_delay").alias("max_abs_delay_ms")))
    return hourly.select("hour_start", "requests", "answered", (F.col("requests") - F.col("answered")).alias("timeouts"),
                         "pairs", "max_abs_delay_ms")


def reply_outages(request_log: DataFrame, reply_log: DataFrame, gap_ms: int = 300_000,
                  broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Periods longer than ``gap_ms`` without any reply, with the requests that arrived meanwhile.

    The next reply time after each distinct reply time is found inside hour
    buckets, and across buckets from each bucket's first time, so no window
    spans the whole log. Requests are matched to outages by hour bucket.
    """
    times = (valid_replies(reply_log).select(F.unix_millis("ts").alias("_ms")).distinct()
             .withColumn("_hour", F.floor(F.col("_ms") / HOUR_MS)))
    inner = times.withColumn("_next", F.lead("_ms").over(Window.partitionBy("_hour").orderBy("_ms")))
    per_hour = times.groupBy("_hour").agg(F.min("_ms").alias("_first"))
    following = per_hour.withColumn("_next_first", F.lead("_first").over(Window.orderBy("_hour")))
    nxt = (inner.join(following.select("_hour", "_next_first"), "_hour")
                .withColumn("_next", F.coalesce("_next", "_next_first")))
    # Materialized once in the shared checkpoint folder: the size check and the join both read it.
    checkpoint_root(request_log.sparkSession)
    outages = (nxt.filter(F.col("_next").isNotNull() & (F.col("_next") - F.col("_ms") > gap_ms))
                  .select(F.col("_ms").alias("_start"), F.col("_next").alias("_end"))
                  .checkpoint())
    spans = outages.withColumn("_hour", F.explode(F.sequence(F.floor(F.col("_start") / HOUR_MS),
                                                             F.floor(F.col("_end") / HOUR_MS))))
    spans = F.broadcast(spans) if spans.count() <= broadcast_rows else spans
    requests = (valid_requests(request_log).select(F.unix_millis("ts").alias("_rms"))
                .withColumn("_hour", F.floor(F.col("_rms") / HOUR_MS)))
    inside = (requests.join(spans, "_hour")
                      .filter((F.col("_rms") > F.col("_start")) & (F.col("_rms") < F.col("_end")))
                      .groupBy("_start").agg(F.count(F.lit(1)).alias("requests")))
    return (outages.join(inside, "_start", "left")
                   .select(F.timestamp_millis("_start").alias("gap_start"), F.timestamp_millis("_end").alias("gap_end"),
                           (F.col("_end") - F.col("_start")).alias("duration_ms"),
                           F.coalesce("requests", F.lit(0)).alias("requests")))


def reply_delay_quantiles_approx(request_log: DataFrame, reply_log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Daily pair count and approximate median, 90th and 99th percentile of reply delay.

    ``percentile_approx`` keeps a mergeable quantile summary per day whose
    rank error is at most 1 / ``accuracy``.
    """
    pairs = correlated(request_log, reply_log).filter(F.col("matched"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], accuracy)
    daily = pairs.groupBy(F.to_date("request_ts").alias("day")).agg(F.count(F.lit(1)).alias("pairs"), q.alias("_q"))
    return daily.select("day", "pairs", F.col("_q")[0].cast("double").alias("p50"),
                        F.col("_q")[1].cast("double").alias("p90"), F.col("_q")[2].cast("double").alias("p99"))
