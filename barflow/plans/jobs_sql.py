"""Reference SQL (DuckDB) for the jobs' resulting tables.

The run date is the latest UTC day holding a bar in the hot table (the
jobs' default), retention's ``now`` the newest bar time.
"""

from barflow.plans.sql_parts import (LATEST_HOT_DAY, SESSION_CATS, candles_sql, day,
                                     movers_sql)

_TS = '"timestamp"'
_HIST_COLS = f'{_TS}, symbol, open, high, low, close, volume, category, seq'


def _export(table: str, cats: str, offset_days: int) -> str:
    d = f"({LATEST_HOT_DAY} - INTERVAL {offset_days} DAY)::DATE"
    return f"""(
  WITH sl AS (SELECT {_HIST_COLS} FROM landed_bars
              WHERE {day(_TS)} = {d} AND category IN ({cats}))
  SELECT {_HIST_COLS} FROM {table}
  WHERE NOT ({day(_TS)} = {d} AND EXISTS (SELECT 1 FROM sl))
  UNION ALL SELECT * FROM sl)"""


SESSION_AFTER_EXPORT = _export("session_history", SESSION_CATS, 0)
CRYPTO_AFTER_EXPORT = _export("crypto_history", "'crypto_currency'", 1)

EXPORT_SESSION_DAY_SQL = f"SELECT * FROM {SESSION_AFTER_EXPORT}"

EXPORT_CRYPTO_DAY_SQL = f"SELECT * FROM {CRYPTO_AFTER_EXPORT}"

SESSION_DAILY_JOB_SQL = f"""
SELECT * FROM candle_board WHERE trade_date <> {LATEST_HOT_DAY}
UNION ALL
{candles_sql(SESSION_AFTER_EXPORT + " h", f"WHERE {day(_TS)} = {LATEST_HOT_DAY}")}
"""

_WINDOW_START = f"({LATEST_HOT_DAY} - INTERVAL 1 DAY)::DATE"

CRYPTO_DAILY_JOB_SQL = f"""
SELECT * FROM mover_board WHERE category = 'crypto_currency' AND trade_day < {_WINDOW_START}
UNION ALL
SELECT * FROM ({movers_sql(f"(SELECT * FROM {CRYPTO_AFTER_EXPORT} WHERE {day(_TS)} >= {_WINDOW_START})",
                           "'crypto_currency'", weekdays=False)})
"""

_NEW_SESSION_MOVERS = movers_sql(
    f"(SELECT * FROM session_history WHERE {day(_TS)} >= {_WINDOW_START})",
    SESSION_CATS, weekdays=True)

MOVERS_REFRESH_JOB_SQL = f"""
SELECT * FROM mover_board WHERE category IN ({SESSION_CATS}) AND trade_day < {_WINDOW_START}
UNION ALL
SELECT * FROM ({_NEW_SESSION_MOVERS})
"""

MERGE_MOVERS_BOARD_SQL = f"""
WITH n AS ({_NEW_SESSION_MOVERS})
SELECT * FROM mover_board o
WHERE category IN ({SESSION_CATS})
  AND NOT EXISTS (SELECT 1 FROM n WHERE n.symbol = o.symbol AND n.trade_day = o.trade_day
                  AND n.category = o.category)
UNION ALL SELECT * FROM n
"""

APPEND_CANDLES_PARITY_SQL = f"""
SELECT * FROM candle_board
UNION ALL
{candles_sql("session_history")}
"""

HOT_TABLE_RETENTION_SQL = f"""
SELECT * FROM landed_bars
WHERE {_TS} + INTERVAL 1 DAY > (SELECT max({_TS}) FROM landed_bars)
"""

COMPACT_HOT_TABLE_SQL = "SELECT * FROM landed_bars"

HISTORY_DEDUPE_REWRITE_SQL = "SELECT DISTINCT * FROM session_history"
