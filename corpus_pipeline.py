"""From raw documents to packed training sequences, in five stages.

Each stage takes the rows that the one before it kept. Its result is written
as Parquet and read again, so a lost machine costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrflow.llm import line_dedup, packing, queries, simhash, substring_dedup, toxicity
from corrflow.session import work_path


def _like(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` as the text now is."""
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    return rows.select(*docs.columns)


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold of their language."""
    scored = toxicity.score_toxicity(docs, queries.toxicity_model(spark, tables_dir))
    return scored.filter(~F.col("toxic")).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return _like(line_dedup.drop_boilerplate(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without long passages that occur elsewhere."""
    return _like(substring_dedup.remove_repeats(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack_texts(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_TEXT)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; intermediate tables go to the session's shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = work_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
