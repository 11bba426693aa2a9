"""Read the source dump tables and the change-message log under explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultflow.model import SourceTable

# Columns of a change-message log, as a Kafka reader returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

MESSAGES_TABLE = "cdc_messages"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_dump(spark: SparkSession, folder: str, table: SourceTable) -> DataFrame:
    """One source table as dumped, with its declared column types."""
    return spark.read.schema(table.spark_schema()).parquet(table_path(folder, table.name))


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The captured change messages (key, value, topic, partition, offset, timestamp)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(folder, MESSAGES_TABLE))


def read_message_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The change messages of a folder of Parquet files, read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """The change messages read straight from Kafka (needs the Kafka connector on the classpath).

    The columns are those of ``MESSAGE_SCHEMA``; the load starts from the
    earliest retained offset unless told otherwise, and a checkpoint then
    decides where a restarted stream resumes.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )
