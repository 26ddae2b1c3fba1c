"""Read and publish messages using a Kafka topic or a file-based substitute.

Both expose ``log_offset``, ``logged_at`` and ``payload`` to consumers. Kafka requires Spark's
``spark-sql-kafka`` package on the classpath.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, monotonically_increasing_id
from pyspark.sql.types import StructType

from wardlens.schemas import COMPLAINT_EVENTS
from wardlens.sources import filesystem

# Micro-batch size limits, which bound memory use and retry cost when processing a backlog.
ROWS_PER_BATCH = 10_000_000
BYTES_PER_BATCH = 2**30

# Kafka offsets are per partition. Interleaving them gives a unique topic-wide offset for up to
# this many partitions and preserves the order within each partition.
_MAX_PARTITIONS = 65_536


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    batch_size: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Read a Kafka topic as a stream, starting from the earliest offset on the first run."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": batch_size,
    }
    return kafka_records_to_messages(
        spark.readStream.format("kafka").options(**options).load()
    )


def kafka_records_to_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema that consumers expect."""
    return records_df.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("log_offset"),
        col("timestamp").alias("logged_at"),
        col("value").cast("string").alias("payload"),
    )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream, oldest first.

    Each micro-batch is limited to ``files_per_batch`` files, or ``BYTES_PER_BATCH`` by default.
    """
    rate_limit = {"maxBytesPerTrigger": BYTES_PER_BATCH}
    if files_per_batch is not None:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**rate_limit).parquet(source_dir)


def publish_to_kafka(
    payloads_df: DataFrame, bootstrap_servers: str, topic: str
) -> None:
    """Publish each ``payload`` without a key, blocking until the brokers acknowledge them all."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
    }
    payloads_df.select(col("payload").alias("value")).write.format("kafka").options(
        **options
    ).save()


def publish_to_folder(payloads_df: DataFrame, topic_dir: str) -> None:
    """Append each ``payload`` to a file-based topic, with offsets above the current maximum."""
    spark = payloads_df.sparkSession
    max_offset = None
    if filesystem.exists(spark, topic_dir):
        existing_df = spark.read.schema(COMPLAINT_EVENTS).parquet(topic_dir)
        max_offset = existing_df.agg(F.max("log_offset")).first()[0]
    offset = monotonically_increasing_id() + (
        0 if max_offset is None else max_offset + 1
    )
    messages_df = payloads_df.select(
        offset.alias("log_offset"), current_timestamp().alias("logged_at"), "payload"
    )
    messages_df.write.parquet(topic_dir, "append")
