"""Reference SQL (DuckDB) for the tables that the upkeep jobs leave."""

from barflow.plans.sql_parts import LATEST_HOT_DAY, SESSION_CATS, candles_sql, day

_TS = '"timestamp"'
_COLUMNS = f"{_TS}, symbol, open, high, low, close, volume, category, seq"
_HISTORIES = {"session_history": SESSION_CATS, "crypto_history": "'crypto_currency'"}


def _both(query) -> str:
    return " UNION ALL ".join(f"(SELECT '{name}' AS table_name, * FROM ({query(name, cats)}))"
                              for name, cats in _HISTORIES.items())


def _appended(name: str, cats: str) -> str:
    back = 0 if name == "session_history" else 1
    return f"""
SELECT {_COLUMNS} FROM {name} UNION ALL
SELECT {_COLUMNS} FROM landed_bars
WHERE category IN ({cats}) AND {day(_TS)} = ({LATEST_HOT_DAY} - INTERVAL {back} DAY)::DATE"""


def _caught_up(name: str, cats: str) -> str:
    return f"""
WITH hot AS (SELECT {_COLUMNS}, {day(_TS)} AS d FROM landed_bars WHERE category IN ({cats})),
old AS (SELECT {_COLUMNS}, {day(_TS)} AS d FROM {name}),
refused AS (SELECT DISTINCT d FROM old WHERE d IN (SELECT d FROM hot)
            AND NOT EXISTS (SELECT 1 FROM hot WHERE hot.d = old.d AND hot.seq = old.seq))
SELECT {_COLUMNS} FROM old WHERE d NOT IN (SELECT d FROM hot) OR d IN (SELECT d FROM refused)
UNION ALL SELECT {_COLUMNS} FROM hot WHERE d NOT IN (SELECT d FROM refused)"""


def _backfilled(name: str, cats: str) -> str:
    return f"""
WITH old AS (SELECT {_COLUMNS}, {day(_TS)} AS d FROM {name}),
late AS (SELECT DISTINCT {_COLUMNS} FROM landed_bars b WHERE category IN ({cats})
         AND {day(_TS)} IN (SELECT d FROM old)
         AND NOT EXISTS (SELECT 1 FROM old WHERE old.d = {day('b.' + _TS)} AND old.seq = b.seq))
SELECT {_COLUMNS} FROM old UNION ALL SELECT {_COLUMNS} FROM late"""


APPEND_HISTORY_PARITY_SQL = _both(_appended)
HISTORY_CATCH_UP_JOB_SQL = _both(_caught_up)
LATE_BAR_BACKFILL_JOB_SQL = _both(_backfilled)

CANDLE_TABLE_REPAIR_SQL = f"""
WITH fresh AS ({candles_sql("session_history")}),
alone AS (SELECT DISTINCT * FROM candle_board c WHERE NOT EXISTS (
            SELECT 1 FROM fresh f WHERE f.symbol = c.symbol AND f.trade_date = c.trade_date))
SELECT * FROM fresh UNION ALL
SELECT * FROM alone QUALIFY count(*) OVER (PARTITION BY symbol, trade_date) = 1
"""
