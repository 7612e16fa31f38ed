"""Find licence notices in documents by diagonal voting.

Every k-gram of a document's words is joined with the places it has in the
templates. A template that stands in the document gives many hits with one
offset between both positions: one diagonal. Hits are counted by diagonal,
diagonals a few words apart are merged (a word put in or left out moves the
rest of a notice to the next diagonal), and the merged span is verified by the
share of the template's words that its k-grams cover. Of templates that differ
by a word or two, only the one that fits a place best counts there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class Template:
    """Words to look for; ``exact`` ones must stand there whole.

    Of the words in ``name``, if any, one at least must be there. Templates with
    the same ``family`` are variants, of which a place can be only one.
    """

    label: str
    text: str
    exact: bool = False
    name: str = ""
    family: str = ""


PHRASES = [
    Template("mit", "mit license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("gpl", "general public license", exact=True),
]

# Sentences that open or state common licences, in lower case without punctuation.
NOTICES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"
                    " and associated documentation files the software to deal in the software without restriction"),
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
                       " with the license you may obtain a copy of the license at", name="apache"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
             name="gnu"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
             name="lesser"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"
                    " provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"
                    " is hereby granted"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", name="mozilla"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", name="unencumbered"),
    *(Template(f"cc-{kind}", f"licensed under cc {kind.replace('-', ' ')} 4 0", name="cc by", family="cc")
      for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")),
]

SHORT_GRAM, NOTICE_GRAM = 2, 4
# A changed word can hide as many words as a k-gram has, so notices of fewer words are sought by short k-grams.
SHORT_NOTICE = 12
MERGE_WITHIN = 3
LEAST_SHARE = 2 / 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def licence_words(text: Column) -> Column:
    """Words of a text: runs of ASCII letters (A-Z in lower case), digits and other characters above ASCII."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")


def _text_key(text: str) -> Column:
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


def _template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """One row for each place of a k-gram in a template; as many as the templates have words."""
    rows = []
    for number, template in enumerate(templates):
        words = template.text.split()
        k = SHORT_GRAM if template.exact or len(words) < SHORT_NOTICE else NOTICE_GRAM
        named = [at for at, word in enumerate(words) if not template.name or word in template.name.split()]
        rows += [(number, template.label, template.exact, template.family or str(number), named, len(words), k, at, " ".join(words[at:at + k]))
                 for at in range(len(words) - k + 1)]
    return spark.createDataFrame(rows, "template int, label string, exact boolean, family string, named array<int>, length int, k int, "
                                       "template_at int, gram string")


def licence_spans(docs: DataFrame, text: str = "text", templates: list[Template] | None = None) -> DataFrame:
    """Verified places of the templates in each distinct text.

    Columns: ``key`` (of the text), ``template``, ``label``, ``exact``,
    ``first_word``, ``n_words`` (of the span, words counted from 0) and
    ``share`` (of the template's words that are there). Null texts count as empty.
    """
    spark = docs.sparkSession
    grams = _template_grams(spark, PHRASES + NOTICES if templates is None else templates)
    words = docs.select(_text_key(text).alias("key"), licence_words(F.col(text)).alias("words"))

    def rolling(k: int) -> Column:
        at = F.sequence(F.lit(1), F.size("words") - (k - 1))
        joined = F.transform(at, lambda i: F.array_join(F.slice("words", i, k), " "))
        return F.when(F.size("words") >= k, joined)

    hits = None
    for k in (SHORT_GRAM, NOTICE_GRAM):
        places = grams.filter(F.col("k") == k).withColumn("gram_hash", F.xxhash64("gram")).withColumnRenamed("gram", "template_gram")
        rolled = (words.select("key", F.posexplode(rolling(k)).alias("at", "gram")).withColumn("gram_hash", F.xxhash64("gram")))
        # The templates are a fixed list of a few hundred k-grams, so that side is always small.
        found = (rolled.join(F.broadcast(places), "gram_hash").filter(F.col("gram") == F.col("template_gram"))
                       .select("key", "template", "label", "exact", "family", "named", "length", "k", "template_at", "at"))
        hits = found if hits is None else hits.unionByName(found)
    template = ["key", "template", "label", "exact", "family", "named", "length", "k"]
    # Copies of a text give the same hits; a place of a template counts once for each diagonal.
    diagonals = (hits.withColumn("diagonal", F.col("at") - F.col("template_at"))
                     .groupBy(*template, "diagonal")
                     .agg(F.collect_set("template_at").alias("seen"), F.min("at").alias("first_word"), F.max("at").alias("last_gram")))
    whole = diagonals.filter(F.col("exact") & (F.size("seen") == F.col("length") - F.col("k") + 1)).select(
        "key", "template", "label", "exact", F.col("diagonal").alias("first_word"), F.col("length").alias("n_words"), F.lit(1.0).alias("share"))
    # A text's diagonals of one template: as many as the text has places, so a window of them is bounded by the text.
    by_template = Window.partitionBy("key", "template").orderBy("diagonal")
    merged = (diagonals.filter(~F.col("exact"))
              .withColumn("new", (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(by_template) > MERGE_WITHIN).cast("int"))
              .withColumn("span", F.sum("new").over(by_template))
              .groupBy(*template, "span")
              .agg(F.flatten(F.collect_list("seen")).alias("seen"), F.min("first_word").alias("first_word"), F.max("last_gram").alias("last_gram"))
              .withColumn("covered", F.array_distinct(F.flatten(F.transform("seen", lambda at: F.sequence(at, at + F.col("k") - 1)))))
              .withColumn("share", F.size("covered") / F.col("length"))
              .filter((F.col("share") >= LEAST_SHARE) & F.arrays_overlap("covered", "named")))
    # Variants of one notice begin within a few words of each other.
    by_family = Window.partitionBy("key", "family").orderBy("first_word")
    by_fit = Window.partitionBy("key", "family", "place").orderBy(F.size("covered").desc(), F.desc("share"))
    merged = (merged.withColumn("apart", (F.col("first_word") - F.lag("first_word", 1, -1 << 30).over(by_family) > MERGE_WITHIN).cast("int"))
              .withColumn("place", F.sum("apart").over(by_family))
              .withColumn("fit", F.rank().over(by_fit)).filter("fit = 1")
              .select("key", "template", "label", "exact", "first_word", (F.col("last_gram") + F.col("k") - F.col("first_word")).alias("n_words"), "share"))
    return whole.unionByName(merged)


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs`` with the licences its text names or quotes.

    ``n_words``; ``n_base``, ``first_word``, ``last_word``: number, smallest
    and largest start of the places of whole phrases (null if none);
    ``base_labels`` of these phrases and ``labels`` of everything found, both
    distinct, sorted and joined by commas; ``score``: the best share of a
    template found, 0 without any. A null or empty text has 0 words and no
    labels; repeated rows are answered each.
    """
    spans = licence_spans(docs, text)
    base = F.when(F.col("exact"), F.col("first_word"))
    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    found = spans.groupBy("key").agg(
        F.count(base).alias("n_base"), F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        joined(F.collect_set(F.when(F.col("exact"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), _text_key(text).alias("key"), F.size(licence_words(F.col(text))).cast("long").alias("n_words"))
    return (rows.join(found, "key", "left").drop("key")
                .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))
