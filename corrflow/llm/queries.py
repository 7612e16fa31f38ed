"""The operators over whole tables, with the settings used in production.

Each function takes a session and a folder of tables. Tokenizer files are
looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corrflow.llm import (lexical_search, license_scan, line_dedup, packing, personal_data, piece_encoding, simhash, substring_dedup, toxicity, vector_search)

TOXIC_FROM = 0.7
END_OF_TEXT = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text (they do, unless it holds U+2581)."""
    model = tokenizer_file("piece_bpe_32k.model")
    # Encoding and decoding run side by side, each with texts, ids and copies of a batch in memory.
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 16 << 20)
    coded = piece_encoding.encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    decoded = piece_encoding.decode_pieces(F.col("ids"), model)
    return coded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", (decoded == F.coalesce("text", F.lit(""))).alias("round_trip"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on a large share of its pages."""
    return line_dedup.drop_boilerplate(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more that occur elsewhere."""
    cut = substring_dedup.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(kept, " "), 256).alias("kept_sha256"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fixed third of all ids whose labels are never learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.Classifier:
    labels = _table(spark, tables_dir, "labels").filter(~is_held_out())
    return toxicity.fit_classifier(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier that never saw the held-out labels."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of at most 4096 tokens, with a checksum of its ids."""
    return packing.pack_texts(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_TEXT, content=packing.CRC32)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and its group of near duplicates."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return vector_search.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.scan_licences(_table(spark, tables_dir, "documents"))


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much personal data each document holds, and where: ``kind:start:end`` by kind, then by place."""
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data.personal_spans(F.col("text")).alias("found"))
    base = [kind.name for kind in personal_data.BASE_KINDS]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(places(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        places(F.col("found")).alias("spans"), F.array_max(F.transform("found", lambda s: s["score"])).alias("highest_score"))


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for the words of each benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
