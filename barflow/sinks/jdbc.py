"""Appending bars to an outside relational database over JDBC.

The database is reached through Spark's JDBC writer: every task opens its
own connection and inserts its partition in batches. Each micro-batch of a
stream is appended once its rows are computed; a batch re-run after a
failure appends again, so delivery is at least once. Readers that need
exactly-once results de-duplicate on (symbol, timestamp, seq), or the
table carries a unique key on those columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from barflow.schemas import HISTORY_COLUMNS


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                num_partitions: int | None = None, batch_size: int = 10_000) -> None:
    """Append ``df`` to ``table``; ``num_partitions`` caps open connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))


def jdbc_batch_writer(url: str, table: str, properties: dict[str, str],
                      num_partitions: int | None = None) -> Callable:
    """foreachBatch body appending each micro-batch's bars to the database."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_jdbc(batch.select(*HISTORY_COLUMNS), url, table, properties, num_partitions)
    return write


def stream_to_jdbc(bars: DataFrame, url: str, table: str, properties: dict[str, str],
                   checkpoint: str, num_partitions: int | None = None):
    """Start a stream that appends every micro-batch of bars to ``table``."""
    return (bars.writeStream.foreachBatch(jdbc_batch_writer(url, table, properties,
                                                            num_partitions))
            .option("checkpointLocation", checkpoint).start())
