"""Reference SQL (DuckDB) for the hot-table reports and audits."""

from barflow.plans.marts_sql import CRYPTO_TOP_MOVERS_SQL, DAILY_CANDLES_SQL, TOP_MOVERS_SQL
from barflow.plans.sql_parts import (EPOCH_FLOOR, LATEST_HOT_DAY, SESSION_CATS,
                                     day, day_start, finite, nan, nan_max,
                                     nan_min, nan_sum, real)

_TS = '"timestamp"'
_ALL_HOT = ('seq, "timestamp", symbol, open, high, low, close, volume, category, '
            'batch_id, landed_at')

BAR_QUALITY_REPORT_SQL = f"""
SELECT category, {day(_TS)} AS bar_day, count(*) AS rows,
  count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                   OR volume IS NULL) AS null_measures,
  count(*) FILTER (WHERE {nan('open')} OR {nan('high')} OR {nan('low')} OR {nan('close')}
                   OR {nan('volume')}) AS nan_measures,
  count(*) FILTER (WHERE open = 0 OR high = 0 OR low = 0 OR close = 0) AS zero_prices,
  count(*) FILTER (WHERE {real('high')} AND {real('low')} AND high < low) AS inverted,
  count(*) FILTER (WHERE regexp_matches(symbol, '^\\s*$')) AS empty_symbols,
  count(*) FILTER (WHERE {_TS} < {EPOCH_FLOOR}) AS epoch_rows,
  count(*) - count(DISTINCT ({_ALL_HOT})) AS exact_repeats
FROM landed_bars GROUP BY 1, 2
"""

INVALID_BAR_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN regexp_matches(symbol, '^\\s*$') THEN 'empty_symbol'
    WHEN {_TS} < {EPOCH_FLOOR} THEN 'epoch_time'
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
      THEN 'missing_value'
    WHEN {nan('open')} OR {nan('high')} OR {nan('low')} OR {nan('close')} OR {nan('volume')}
      THEN 'nan_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN volume < 0 THEN 'negative_volume'
    WHEN high < low THEN 'high_below_low'
    WHEN open < low OR open > high THEN 'open_outside_range'
    WHEN close < low OR close > high THEN 'close_outside_range'
  END AS reason
  FROM landed_bars
) WHERE reason IS NOT NULL
"""

DUPLICATE_BAR_REPORT_SQL = f"""
WITH b AS (SELECT *, {day(_TS)} AS bar_day FROM landed_bars),
g AS (
  SELECT symbol, category, bar_day, count(*) AS rows,
         count(DISTINCT ({_ALL_HOT})) AS dr,
         count(DISTINCT {_TS}) AS minute_keys,
         count(DISTINCT row(seq)) AS seqs,
         count(DISTINCT ({_TS}, open, high, low, close, volume)) AS tuples
  FROM b GROUP BY 1, 2, 3),
r AS (
  SELECT symbol, category, bar_day, count(*) FILTER (WHERE v > 1) AS revised
  FROM (SELECT symbol, category, bar_day, {_TS},
               count(DISTINCT (open, high, low, close, volume)) AS v
        FROM b GROUP BY 1, 2, 3, 4)
  GROUP BY 1, 2, 3)
SELECT g.symbol, g.category, g.bar_day, rows, rows - dr AS stored_twice, minute_keys,
       seqs - tuples AS resent, revised
FROM g JOIN r USING (symbol, category, bar_day)
"""

_ROW_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    "seq", "landed_at", "batch_id", _TS, "symbol", "open", "high", "low", "close",
    "volume", "category"))

RESOLVE_REVISED_BARS_SQL = f"""
SELECT {_ALL_HOT} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, category, {_TS} ORDER BY {_ROW_ORDER}) AS rn
  FROM landed_bars) WHERE rn = 1
"""

_LATEST_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in (
    _TS, "seq", "landed_at", "symbol", "open", "high", "low", "close", "volume",
    "category", "batch_id"))

LATEST_BAR_SQL = f"""
SELECT {_ALL_HOT} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY {_LATEST_ORDER}) AS rn
  FROM landed_bars) WHERE rn = 1
"""

LATE_BAR_REPORT_SQL = f"""
SELECT category, {day(_TS)} AS bar_day, count(*) AS late_rows,
       max(epoch_us(landed_at) - epoch_us({_TS})) / 1e6 AS max_delay_s
FROM landed_bars
WHERE (category IN ({SESSION_CATS}) AND landed_at > {day_start(day(_TS), 1)})
   OR (category = 'crypto_currency' AND landed_at > {day_start(day(_TS), 2)})
GROUP BY 1, 2
"""

SYMBOL_ACTIVITY_SUMMARY_SQL = f"""
SELECT symbol, category, min({_TS}) AS first_bar, max({_TS}) AS last_bar,
       count(DISTINCT {day(_TS)}) AS active_days, count(*) AS bars,
       count(DISTINCT {_TS}) AS distinct_times, max(landed_at) AS last_landed
FROM landed_bars GROUP BY 1, 2
"""

FEED_GAP_REPORT_SQL = f"""
WITH t AS (
  SELECT DISTINCT symbol, category, {day(_TS)} AS bar_day, {_TS}
  FROM landed_bars WHERE symbol IS NOT NULL AND {_TS} IS NOT NULL),
g AS (
  SELECT *, lag({_TS}) OVER (PARTITION BY symbol, category, bar_day ORDER BY {_TS}) AS prev
  FROM t)
SELECT symbol, category, bar_day, count(*) AS bars,
       max((epoch_us({_TS}) - epoch_us(prev)) / 1e6) AS max_gap_s,
       first(prev ORDER BY (epoch_us({_TS}) - epoch_us(prev)) DESC NULLS LAST, {_TS}) AS gap_start
FROM g GROUP BY 1, 2, 3
"""

CANDLE_BOARD_CONFLICTS_SQL = """
SELECT symbol, trade_date, count(*) AS copies,
       count(DISTINCT (symbol, trade_date, day_low, day_high, day_open, day_close,
                       total_volume)) AS variants
FROM candle_board GROUP BY 1, 2 HAVING count(*) > 1
"""

MOVERS_BOARD_AUDIT_SQL = f"""
WITH b AS (
  SELECT *, CASE WHEN {real('return_pct')} THEN return_pct END AS r,
         CASE WHEN open_price = 0 THEN NULL
              ELSE (close_price - open_price) / open_price END AS calc
  FROM mover_board),
f AS (
  SELECT trade_day, category, symbol,
    gain_rank > 5 AND loss_rank > 5 AS stale,
    gain_rank <> (CASE WHEN r IS NULL THEN 1 ELSE
      rank() OVER (PARTITION BY trade_day, category ORDER BY r DESC NULLS LAST) END)
    OR loss_rank <> (CASE WHEN r IS NULL THEN 1 ELSE
      rank() OVER (PARTITION BY trade_day, category ORDER BY r ASC NULLS LAST) END) AS bad_rank,
    CASE WHEN return_pct IS NULL THEN {finite('calc')}
         ELSE NOT coalesce(abs(return_pct - calc) <= 1e-9 * abs(calc), false) END AS bad_ret
  FROM b),
d AS (
  SELECT trade_day, category, count(*) FILTER (WHERE n > 1) AS dup_keys
  FROM (SELECT trade_day, category, symbol, count(*) AS n FROM mover_board GROUP BY 1, 2, 3)
  GROUP BY 1, 2)
SELECT f.trade_day, f.category, count(*) AS rows, any_value(d.dup_keys) AS dup_keys,
       count(*) FILTER (WHERE stale) AS stale_rows,
       count(*) FILTER (WHERE bad_rank) AS bad_ranks,
       count(*) FILTER (WHERE bad_ret) AS bad_returns
FROM f JOIN d USING (trade_day, category) GROUP BY 1, 2
"""

HISTORY_RELOAD_DAYS_SQL = f"""
SELECT table_name, bar_day, rows, distinct_seqs, rows - distinct_seqs AS repeated_rows,
       rows / distinct_seqs AS load_factor
FROM (
  SELECT 'session_history' AS table_name, {day(_TS)} AS bar_day, count(*) AS rows,
         count(DISTINCT seq) AS distinct_seqs FROM session_history GROUP BY 1, 2
  UNION ALL
  SELECT 'crypto_history', {day(_TS)}, count(*), count(DISTINCT seq)
  FROM crypto_history GROUP BY 1, 2)
WHERE rows > distinct_seqs
"""

EXPORT_RECONCILIATION_SQL = f"""
WITH hot AS (SELECT category, {day(_TS)} AS bar_day, seq, count(*) AS n
             FROM landed_bars GROUP BY 1, 2, 3),
hist AS (SELECT category, {day(_TS)} AS bar_day, seq, count(*) AS n
         FROM (SELECT * FROM session_history UNION ALL SELECT * FROM crypto_history)
         GROUP BY 1, 2, 3),
j AS (SELECT coalesce(h.category, s.category) AS category,
             coalesce(h.bar_day, s.bar_day) AS bar_day, h.n AS hn, s.n AS sn
      FROM hot h FULL OUTER JOIN hist s
        ON h.category = s.category AND h.bar_day = s.bar_day AND h.seq = s.seq),
a AS (SELECT category, bar_day, coalesce(sum(hn), 0)::BIGINT AS hot_rows,
             coalesce(sum(sn), 0)::BIGINT AS history_rows,
             count(hn) AS hot_seqs, count(sn) AS history_seqs,
             count(*) FILTER (WHERE hn IS NOT NULL AND sn IS NULL) AS only_hot,
             count(*) FILTER (WHERE sn IS NOT NULL AND hn IS NULL) AS only_history
      FROM j GROUP BY 1, 2)
SELECT *, CASE WHEN history_rows = 0 THEN 'missing'
               WHEN hot_rows = 0 THEN 'not_in_hot'
               WHEN only_hot = 0 AND only_history = 0 AND history_rows = hot_rows THEN 'match'
               ELSE 'differs' END AS status
FROM a
"""

UNKNOWN_SYMBOLS_SQL = f"""
WITH p AS (SELECT DISTINCT symbol, category FROM listings),
u AS (SELECT * FROM landed_bars b
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.symbol = b.symbol AND p.category = b.category))
SELECT symbol, category, count(*) AS rows, min({_TS}) AS first_seen, max({_TS}) AS last_seen,
       symbol IN (SELECT symbol FROM p) AS listed_elsewhere
FROM u GROUP BY 1, 2
"""

LIVE_CANDLES_SQL = f"""
SELECT symbol, category, {day(_TS)} AS trade_date,
       {nan_min('low')} AS day_low, {nan_max('high')} AS day_high,
       first(open ORDER BY {_TS}, seq, open NULLS LAST) AS day_open,
       last(close ORDER BY {_TS}, seq, close NULLS FIRST) AS day_close,
       {nan_sum('volume')} AS total_volume, count(*) AS bars
FROM landed_bars WHERE {day(_TS)} = {LATEST_HOT_DAY}
GROUP BY 1, 2, 3
"""


def _drift_sql(mart: str, fresh: str, stored: str, day: str, values: str) -> str:
    """One mart's part of the drift report; ``fresh`` and ``stored`` are queries."""
    same = " AND ".join(
        f"(f.{c} IS NOT DISTINCT FROM s.{c} OR coalesce(abs(f.{c} - s.{c}) < 'inf'::DOUBLE AND "
        f"abs(f.{c} - s.{c}) <= 1e-9 * greatest(abs(f.{c}), abs(s.{c})), false))" for c in values.split())
    category = "''" if mart == "candles" else "category"
    key = f"coalesce(symbol, '<none>') || '|' || coalesce({category}, '<none>') || '|' || coalesce({day}::VARCHAR, '')"
    return f"""
SELECT '{mart}' AS mart, day, sum(fresh)::BIGINT AS fresh_rows, sum(stored)::BIGINT AS stored_rows,
       sum(missing)::BIGINT AS missing, sum(surplus)::BIGINT AS surplus, sum(changed)::BIGINT AS changed,
       (sum(stored) - count(DISTINCT stored_key))::BIGINT AS repeated
FROM (
  WITH f AS (SELECT *, {key} AS k FROM ({fresh})), s AS (SELECT *, {key} AS k FROM ({stored}))
  SELECT {day} AS day, 1 AS fresh, 0 AS stored, (k NOT IN (SELECT k FROM s))::INT AS missing,
         0 AS surplus, 0 AS changed, NULL AS stored_key FROM f
  UNION ALL
  SELECT s.{day}, 0, 1, 0, (f.k IS NULL)::INT, (f.k IS NOT NULL AND NOT ({same}))::INT, s.k
  FROM s LEFT JOIN f ON s.k = f.k)
GROUP BY day"""


_MOVER_VALUES = "open_price close_price return_pct gain_rank loss_rank"

MART_DRIFT_REPORT_SQL = " UNION ALL ".join([
    _drift_sql("candles", DAILY_CANDLES_SQL, "SELECT * FROM candle_board", "trade_date",
               "day_low day_high day_open day_close total_volume"),
    _drift_sql("session_movers", TOP_MOVERS_SQL,
               "SELECT * FROM mover_board WHERE category IS DISTINCT FROM 'crypto_currency'", "trade_day", _MOVER_VALUES),
    _drift_sql("crypto_movers", CRYPTO_TOP_MOVERS_SQL,
               "SELECT * FROM mover_board WHERE category = 'crypto_currency'", "trade_day", _MOVER_VALUES)])
