"""The landed change topic: one row per topic record.

Columns: ``topic``, ``kafka_partition``, ``kafka_offset``, ``append_ts`` and
``value`` (the record text).  The same data can be read as a batch or as an
unbounded stream of files; :func:`read_kafka` reads a live broker instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import prepare
from tidelog.sources.tables import stream_path, table_path

TOPIC_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, append_ts timestamp, value string"
TOPIC_TABLE = "cdc_topic"
DEFAULT_TOPIC = "postgresql_cdc"


def read_topic(spark: SparkSession, base: str, name: str = TOPIC_TABLE, partitions: int | None = None) -> DataFrame:
    """The landed topic as a batch.

    Parsing JSON dominates every topic job.  A topic landed as one large file is
    read in few tasks; ``partitions`` spreads its records by position over that
    many first, at the price of a shuffle of the whole text.
    """
    prepare(spark)
    topic = spark.read.parquet(table_path(base, name))
    return topic.repartition(partitions, "kafka_partition", "kafka_offset") if partitions else topic


def stream_topic(
    spark: SparkSession,
    base: str,
    name: str = TOPIC_TABLE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The landed topic as a file stream: every file of the table, whether it is one file or a folder."""
    prepare(spark)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(base, name))


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    stream: bool = False,
    min_partitions: int | None = None,
) -> DataFrame:
    """The topic straight from a broker, in the landed layout.

    ``min_partitions`` splits each topic partition's offset range into several
    tasks, so parsing spreads over the cluster without a shuffle even when the
    topic has few partitions.  Needs the Kafka connector on the class path; not
    exercised by the tests.
    """
    prepare(spark)
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("append_ts"),
        F.col("value").cast("string").alias("value"),
    )
