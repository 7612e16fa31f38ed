"""Reading and writing log tables.

A log table holds one row per delivered record with the columns of Spark's
Kafka source. Exports may deliver a record twice; rows sharing
(topic, partition, offset) are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corrflow.schemas import LOG_COLUMNS, LOG_SCHEMA, RECORD_ID

REQUEST_LOG = "request_log"
REPLY_LOG = "reply_log"
RATE_LOG = "rate_log"
RATE_SHEET = "rate_sheet"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


# Session setting: partitions that log records are dealt out to as they are read.
READ_PARTITIONS = "corrflow.log.partitions"


def read_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a log table in the log schema.

    A few large Parquet row groups put all JSON parsing in a handful of tasks.
    Set ``corrflow.log.partitions`` in the session to deal the records out by
    their id as they are read. The dedup of records needs that partitioning
    anyway. Leave it unset for logs of many files.
    """
    log = read_table(spark, tables_dir, name).select(*LOG_COLUMNS)
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return log.repartition(int(partitions), *RECORD_ID) if partitions else log


def read_log_stream(spark: SparkSession, tables_dir: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a log table folder as a stream of appended Parquet files."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(tables_dir.rstrip("/") + f"/{name}")


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     streaming: bool = True) -> DataFrame:
    """Read a topic from a message broker in the same log schema.

    Starts at the earliest record, as the service does; progress is kept by
    the streaming checkpoint.
    """
    reader = spark.readStream if streaming else spark.read
    return (reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
            .select(*LOG_COLUMNS))


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: drop copies that share (topic, partition, offset).

    Copies are equal in every column, so keeping any one is exact.
    """
    return log.dropDuplicates(RECORD_ID)


def write_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append (or write) rows in the log schema to a Parquet log table."""
    (df.select(*[F.col(c).cast(LOG_SCHEMA[c].dataType) for c in LOG_COLUMNS])
       .write.mode(mode).parquet(path))


def write_kafka_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send key/value rows to a topic of a message broker."""
    (df.select("key", "value")
       .write.format("kafka")
       .option("kafka.bootstrap.servers", bootstrap_servers)
       .option("topic", topic)
       .save())
