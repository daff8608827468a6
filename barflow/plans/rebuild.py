"""Rebuild of every stored table from the topic log alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.time import utc_day
from barflow.operators.candles import daily_candles
from barflow.operators.messages import RECORD_KEY, decode_messages, quarantine, well_formed
from barflow.operators.movers import crypto_movers, movers
from barflow.plans.common import begin, table
from barflow.schemas import CRYPTO, HISTORY_COLUMNS, MOVER_COLUMNS, MOVER_SCHEMA
from barflow.session import cut_lineage, new_run_dir, stored_result
from barflow.sinks.releases import publish_release, read_release
from barflow.sinks.tables import BAR_DAY


def rebuild_tables(spark: SparkSession, log: DataFrame, root: str) -> None:
    """Decode the log once and replace both histories, candles, movers and rejects together.

    A record counts once however often it is stored. Bars of one time go by
    their offset, then their partition and topic. ``root`` is the folder of the releases.
    """
    bars = cut_lineage(well_formed(decode_messages(log)).dropDuplicates(RECORD_KEY))
    # The whole position orders bars here; the stored histories keep the offset.
    placed = bars.withColumn("category", F.col("topic")).withColumn("seq", F.struct("log_offset", "topic_part", "topic"))
    is_crypto = F.col("category") == CRYPTO
    session, crypto = placed.where(~is_crypto), placed.where(is_crypto)

    def stored(rows: DataFrame) -> tuple:
        rows = rows.withColumn("seq", F.col("log_offset")).select(*HISTORY_COLUMNS, utc_day("timestamp").alias(BAR_DAY))
        return rows, BAR_DAY, ["symbol", "timestamp"]

    publish_release(spark, root, {
        "session_history": stored(session), "crypto_history": stored(crypto),
        "candles": (daily_candles(session), "trade_date", ["symbol"]),
        "top_movers": (movers(session, None, True).select(*MOVER_COLUMNS), "trade_day", ["category"]),
        "crypto_top_movers": (crypto_movers(crypto), "trade_day", ["category"]),
        "rejects": (quarantine(log).dropDuplicates(RECORD_KEY), None, None)})


@stored_result
def rebuild_from_topic_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both histories, candles, movers and rejects from the stored log; returns the movers."""
    begin(spark)
    root = new_run_dir(spark, "rebuilt")
    rebuild_tables(spark, table(spark, tables_dir, "quote_messages"), root)
    return (read_release(spark, root, "top_movers", MOVER_SCHEMA).select(*MOVER_COLUMNS)
            .unionByName(read_release(spark, root, "crypto_top_movers", MOVER_SCHEMA).select(*MOVER_COLUMNS)))
