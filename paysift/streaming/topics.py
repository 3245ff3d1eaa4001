"""Reading and writing the payment message topic.

In production the topic is a Kafka topic (``format("kafka")`` with
``kafka.bootstrap.servers`` and ``subscribe`` options). Any source that
yields the broker record columns (key, value, topic, partition, offset,
timestamp, timestampType) works the same, for example a folder of Parquet
files holding recorded broker records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.messages import decode_message, encode_message
from paysift.schemas import BROKER_RECORD, MESSAGE_COLUMNS


def read_topic_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                      options: Mapping[str, str] | None = None) -> DataFrame:
    """Streaming DataFrame of broker records from a topic source or a folder of records.

    A Kafka topic is read from the earliest offsets on the first start, so no
    record sent before the job started is skipped; afterwards the query's
    checkpoint decides where it resumes. ``options`` can bound what one batch takes
    after a pause: ``maxOffsetsPerTrigger`` for Kafka, ``maxFilesPerTrigger`` for a folder.
    """
    reader = spark.readStream.format(fmt)
    options = dict(options or {})
    if fmt == "kafka":
        options.setdefault("startingOffsets", "earliest")
    else:
        reader = reader.schema(BROKER_RECORD)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()


def decode_records(records: DataFrame, keep_position: bool = True) -> DataFrame:
    """Decode each broker record's value into the eight message fields.

    Undecodable values keep their row with NULL fields. With
    ``keep_position`` the topic, partition, offset and timestamp stay.
    """
    decoded = records.select("*", decode_message("value").alias("_msg"))
    position = ["topic", "partition", "offset", "timestamp"] if keep_position else []
    return decoded.select(*position, *[F.col("_msg." + c).alias(c) for c in MESSAGE_COLUMNS])


def encode_messages(payments: DataFrame) -> DataFrame:
    """Keyed JSON messages: key is the transaction id, value the eight fields as JSON text."""
    return payments.select(F.col("transaction_id").alias("key"), encode_message().alias("value"))


def publish_messages(messages: DataFrame, fmt: str = "kafka", path: str | None = None,
                     options: Mapping[str, str] | None = None) -> None:
    """Write keyed messages to the topic (``options`` name it) or to a folder of records."""
    writer = messages.write.format(fmt)
    if fmt != "kafka":
        writer = writer.mode("append")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if path:
        writer.save(path)
    else:
        writer.save()
