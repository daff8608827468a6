"""Reference SQL (DuckDB) stating what the marts return.

Written with ordered ``first``/``last`` aggregates and rank windows, so it
checks the Spark plans' ordered-aggregate form independently.
"""

from barflow.plans.sql_parts import SESSION_CATS, candles_sql, movers_sql

DAILY_CANDLES_SQL = candles_sql("session_history")

TOP_MOVERS_SQL = movers_sql("session_history", SESSION_CATS, weekdays=True)

CRYPTO_TOP_MOVERS_SQL = movers_sql("crypto_history", "'crypto_currency'", weekdays=False)

STAGED_BARS_SQL = """
SELECT "timestamp" AS ts, symbol, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
       CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close,
       CAST(volume AS DOUBLE) AS volume, category, seq
FROM session_history
"""
