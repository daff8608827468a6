"""Topic sources and sinks on a message broker.

The five categories are five topics; a record's key is the symbol and its
value the JSON bar. These functions need Spark's Kafka connector on the
classpath; without it, the same jobs run over stored topic logs (a file
stream with the same ``topic, key, value`` columns, see
``barflow.sources.tables.read_stream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import CATEGORIES


def read_topics(spark: SparkSession, bootstrap_servers: str, topics=CATEGORIES,
                starting_offsets: str = "earliest") -> DataFrame:
    """Stream of records from the category topics, keeping each row's topic.

    Columns match the stored log: topic, topic_part, log_offset, key,
    value, broker_ts. Offsets are tracked by the query's checkpoint, so a
    restart resumes where the last committed batch ended.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.selectExpr("topic", "partition AS topic_part", "offset AS log_offset",
                          "key", "value", "timestamp AS broker_ts")


def write_topics(messages: DataFrame, bootstrap_servers: str, checkpoint: str | None = None):
    """Send (topic, key, value) rows, each to its own topic.

    A batch DataFrame is written once; a streaming one starts a query with
    ``checkpoint`` (at-least-once delivery, as the broker protocol gives).
    """
    cols = messages.select("topic", "key", "value")
    if cols.isStreaming:
        return (cols.writeStream.format("kafka")
                .option("kafka.bootstrap.servers", bootstrap_servers)
                .option("checkpointLocation", checkpoint).start())
    (cols.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
    return None
