"""Message-topic source and sink (Kafka).

These need the Spark Kafka connector on the classpath
(``org.apache.spark:spark-sql-kafka-0-10``); without it Spark reports the missing data
source when the read or write starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, brokers: str, topics: str | list[str], stream: bool = True, **options: str) -> DataFrame:
    """Message values of one or more topics as strings, with topic, partition, offset and
    arrival time; message keys are ignored."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = spark.readStream if stream else spark.read
    raw = reader.format("kafka").option("kafka.bootstrap.servers", brokers).option("subscribe", names)
    for key, value in options.items():
        raw = raw.option(key, value)
    frame = raw.load()
    return frame.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value")
    )


def write_kafka(df: DataFrame, brokers: str, topic: str) -> None:
    """Publishes each row's ``value`` column as a message without a key."""
    df.select("value").write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic).save()
