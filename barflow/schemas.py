"""Schemas of the stored tables, declared once.

Measures are 64-bit doubles end to end; timestamps are UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

BAR_FIELDS = ["timestamp", "symbol", "open", "high", "low", "close", "volume"]
MEASURES = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]

SESSION_CATEGORIES = ("stocks", "etfs", "currencies", "indices")
CRYPTO = "crypto_currency"
CATEGORIES = ("stocks", "crypto_currency", "indices", "etfs", "currencies")

HOT_COLUMNS = ["seq", "timestamp", "symbol", "open", "high", "low", "close",
               "volume", "category", "batch_id", "landed_at"]
HISTORY_COLUMNS = ["timestamp", "symbol", "open", "high", "low", "close",
                   "volume", "category", "seq"]
CANDLE_COLUMNS = ["symbol", "trade_date", "day_low", "day_high", "day_open",
                  "day_close", "total_volume"]
MOVER_COLUMNS = ["symbol", "category", "trade_day", "open_price",
                 "close_price", "return_pct", "gain_rank", "loss_rank"]
VENDOR_COLUMNS = ["symbol", "Datetime", "Open", "High", "Low", "Close",
                  "Volume", "fetched_at"]
MESSAGE_COLUMNS = ["topic", "topic_part", "log_offset", "key", "value",
                   "broker_ts"]

_D = T.DoubleType()

HOT_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", _D), T.StructField("high", _D),
    T.StructField("low", _D), T.StructField("close", _D),
    T.StructField("volume", _D),
    T.StructField("category", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open", _D), T.StructField("high", _D),
    T.StructField("low", _D), T.StructField("close", _D),
    T.StructField("volume", _D),
    T.StructField("category", T.StringType()),
    T.StructField("seq", T.LongType()),
])

VENDOR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("Datetime", T.TimestampType()),
    T.StructField("Open", _D), T.StructField("High", _D),
    T.StructField("Low", _D), T.StructField("Close", _D),
    T.StructField("Volume", _D),
    T.StructField("fetched_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("broker_ts", T.TimestampType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("quote_currency", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

CANDLE_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("day_low", _D), T.StructField("day_high", _D),
    T.StructField("day_open", _D), T.StructField("day_close", _D),
    T.StructField("total_volume", _D),
])

MOVER_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("trade_day", T.DateType()),
    T.StructField("open_price", _D), T.StructField("close_price", _D),
    T.StructField("return_pct", _D),
    T.StructField("gain_rank", T.LongType()),
    T.StructField("loss_rank", T.LongType()),
])

# Payload of one bar message: the seven fields the decoder reads. The time
# is kept as text here and converted by the decoder.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", _D), T.StructField("high", _D),
    T.StructField("low", _D), T.StructField("close", _D),
    T.StructField("volume", _D),
])

TABLE_SCHEMAS = {
    "landed_bars": HOT_SCHEMA,
    "session_history": HISTORY_SCHEMA,
    "crypto_history": HISTORY_SCHEMA,
    "vendor_minutes": VENDOR_SCHEMA,
    "quote_messages": MESSAGE_SCHEMA,
    "listings": LISTING_SCHEMA,
    "candle_board": CANDLE_SCHEMA,
    "mover_board": MOVER_SCHEMA,
}
