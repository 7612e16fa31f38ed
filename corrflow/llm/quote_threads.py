"""Rebuild conversations from messages that quote each other.

Mail and forum replies repeat what they answer behind ``>`` marks, nested as
deep as the exchange. Each quoted line is normalised and hashed, and joined to
the message of the same archive that wrote it last before. Most of a message's
innermost quotes point to the message it answers. The links give every message
its place in a conversation, and the quotes themselves are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from corrflow.operators.next_event import events_around
from corrflow.session import checkpoint_root

# Message numbers that are put in order together, so one task never orders all copies of a common line.
NUMBERS_PER_BUCKET = 10_000

_MARKS = r"^\s*(?:>\s?)*"


def quote_level(line: Column) -> Column:
    """How deep a line is quoted: the number of ``>`` marks before it."""
    marks = F.regexp_extract(line, _MARKS, 0)
    return F.length(F.regexp_replace(marks, "[^>]", ""))


def own_text(text: Column) -> Column:
    """A message without its quoted lines, trimmed."""
    kept = F.filter(F.split(text, "\n", -1), lambda line: quote_level(line) == 0)
    return F.trim(F.array_join(kept, "\n"))


def _passages(messages: DataFrame) -> DataFrame:
    """``group, message, level, passage``: hash of each line that has letters or digits, without marks, case and spacing."""
    lines = messages.select("group", "message", F.explode(F.split("text", "\n")).alias("line"))
    bare = F.trim(F.regexp_replace(F.lower(F.regexp_replace("line", _MARKS, "")), r"\s+", " "))
    return (lines.select("group", "message", quote_level(F.col("line")).alias("level"), bare.alias("bare"))
                 .filter(F.col("bare") != "").select("group", "message", "level", F.xxhash64("bare").alias("passage")))


def reply_links(messages: DataFrame) -> DataFrame:
    """``group, message, parent``: the earlier message that each message answers, where its quotes tell.

    A quoted line refers to the last message before that wrote it, since short
    answers recur. The parent is sought among the least nested quotes that have
    an original. It is the message that wrote most of them, the earlier one on a
    tie: a later one may have repeated a line of it, but not the other way round.
    """
    passages = _passages(messages).withColumn("key", F.struct("group", "passage"))
    originals = passages.filter("level = 0").select("key", F.col("message").alias("at"), F.struct("message").alias("event")).distinct()
    quotes = passages.filter("level > 0").select("key", (F.col("message") - 1).alias("at"), F.struct("group", "message", "level").alias("probe"))
    votes = (events_around(quotes, originals, NUMBERS_PER_BUCKET).filter(F.col("before").isNotNull())
             .groupBy("probe.group", "probe.message", "probe.level", F.col("before").alias("parent")).agg(F.count("*").alias("n")))
    return (votes.groupBy("group", "message").agg(F.max_by("parent", F.struct(-F.col("level"), "n", -F.col("parent"))).alias("parent")))


def rebuild_conversations(messages: DataFrame, group: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """One row for each message with its place in a reply-ordered conversation.

    ``group`` is the archive or mailing list that a quote can refer to and
    ``order`` a whole number that orders and names its messages. Returns
    ``group, root, depth, message, parent, text``, sorted by the first four:
    ``root`` is the conversation's first message, ``depth`` the number of
    replies from there, and ``text`` has no quotes.

    A message that quotes nothing known starts a conversation. Every different
    message comes out once. Of messages that share a group and order, the least text
    keeps the number. The others, and messages without an order, get a
    negative number of their own, made from order and text; they can be answered,
    but count as earlier than all others. A null group counts as -1, a null text
    as empty.
    """
    checkpoint_root(messages.sparkSession)
    own_number = (-2 - F.xxhash64("order", "text").bitwiseAND(F.lit((1 << 62) - 1))).alias("own_number")
    named = (messages.select(F.coalesce(F.col(group).cast("long"), F.lit(-1)).alias("group"), F.col(order).cast("long").alias("order"),
                             F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
                     .select("group", "text", own_number, F.coalesce("order", own_number).alias("message")).repartition("group", "message").distinct())
    first = F.min("text").over(Window.partitionBy("group", "message"))
    # Joined several times below.
    named = named.withColumn("first", first).select("group", F.when(F.col("text") == F.col("first"), F.col("message")).otherwise(F.col("own_number")).alias("message"), "text").checkpoint()
    links = reply_links(named).checkpoint()
    # Each round a message takes its ancestor's ancestor, so paths halve in length.
    paths = links.select("group", "message", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    while True:
        above = paths.select("group", F.col("message").alias("root"), F.col("root").alias("_root"), F.col("depth").alias("_depth"))
        joined = paths.join(above, ["group", "root"], "left").select(
            "group", "message", F.coalesce("_root", "root").alias("root"), (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth"),
            F.col("_root").isNotNull().alias("moved")).checkpoint()
        paths = joined.drop("moved")
        if joined.filter("moved").isEmpty():
            break
    return (named.join(links, ["group", "message"], "left").join(paths, ["group", "message"], "left")
                 .select("group", F.coalesce("root", "message").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "message", "parent",
                         own_text(F.col("text")).alias("text"))
                 .orderBy("group", "root", "depth", "message"))
