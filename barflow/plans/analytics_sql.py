"""Reference SQL (DuckDB) for the market analytics."""

from barflow.plans.sql_parts import (FIRST_OPEN, HISTORY, KEPT_DAILY, LAST_CLOSE,
                                     day, finite, movers_sql, nan_max, nan_min,
                                     nan_sum, real)

_TS = '"timestamp"'
_W = "PARTITION BY symbol ORDER BY trade_date"

DAILY_RETURN_SERIES_SQL = f"""
WITH {KEPT_DAILY}
SELECT symbol, trade_date, day_close, prev_close,
       (day_close - prev_close) / prev_close AS daily_return
FROM prev
"""

MOVING_AVERAGES_SQL = f"""
WITH {KEPT_DAILY}
SELECT symbol, trade_date, day_close,
  CASE WHEN count(*) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) = 5
       THEN avg(day_close) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) END AS sma_5,
  CASE WHEN count(*) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN avg(day_close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20
FROM kept
"""

BOLLINGER_BANDS_SQL = f"""
WITH {KEPT_DAILY}, b AS (
  SELECT symbol, trade_date, day_close,
    count(*) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
    avg(day_close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS middle,
    stddev_pop(day_close) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd
  FROM kept)
SELECT symbol, trade_date, day_close, middle, middle + 2 * sd AS upper, middle - 2 * sd AS lower
FROM b WHERE n = 20
"""

ROLLING_VOLATILITY_20D_SQL = f"""
WITH {KEPT_DAILY}, r AS (SELECT *, ln(day_close / prev_close) AS r FROM prev)
SELECT symbol, trade_date,
  CASE WHEN count(r) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) = 20
       THEN stddev_samp(r) OVER ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS vol_20d
FROM r
"""

RANGE_BREAKOUTS_SQL = f"""
WITH {KEPT_DAILY}, w AS (
  SELECT *, count(*) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS n,
         max(day_high) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_high,
         min(day_low) OVER ({_W} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS prior_low
  FROM kept)
SELECT symbol, trade_date, 'high' AS kind, day_high, day_low, prior_high, prior_low
FROM w WHERE n = 20 AND day_high > prior_high
UNION ALL
SELECT symbol, trade_date, 'low', day_high, day_low, prior_high, prior_low
FROM w WHERE n = 20 AND day_low < prior_low
"""

OVERNIGHT_GAPS_SQL = f"""
WITH {KEPT_DAILY}
SELECT symbol, trade_date, day_open, prev_close, (day_open - prev_close) / prev_close AS gap
FROM prev WHERE prev_close IS NOT NULL AND {real('day_open')}
"""

MAX_DRAWDOWN_SQL = f"""
WITH {KEPT_DAILY}, p AS (
  SELECT *, max(day_close) OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM kept), d AS (
  SELECT *, (peak - day_close) / peak AS dd,
         min(trade_date) OVER (PARTITION BY symbol, peak) AS peak_date
  FROM p)
SELECT symbol, max(dd) AS max_drawdown,
       first(peak_date ORDER BY dd DESC, trade_date) AS peak_date,
       first(trade_date ORDER BY dd DESC, trade_date) AS trough_date,
       count(*) AS days
FROM d GROUP BY 1
"""

EMA_DAILY_CLOSE_SQL = f"""
WITH RECURSIVE {KEPT_DAILY}, k AS (
  SELECT symbol, trade_date, day_close,
         row_number() OVER ({_W}) AS rn FROM kept),
e(symbol, rn, trade_date, day_close, ema) AS (
  SELECT symbol, rn, trade_date, day_close, day_close FROM k WHERE rn = 1
  UNION ALL
  SELECT k.symbol, k.rn, k.trade_date, k.day_close,
         (2.0::DOUBLE / 21.0) * k.day_close + (1.0 - 2.0::DOUBLE / 21.0) * e.ema
  FROM e JOIN k ON k.symbol = e.symbol AND k.rn = e.rn + 1)
SELECT symbol, trade_date, day_close, ema FROM e
"""

RSI_14_SQL = f"""
WITH RECURSIVE {KEPT_DAILY}, k AS (
  SELECT symbol, trade_date, day_close,
         row_number() OVER ({_W}) AS rn,
         greatest(day_close - lag(day_close) OVER ({_W}), 0) AS gain,
         greatest(lag(day_close) OVER ({_W}) - day_close, 0) AS loss
  FROM kept),
init AS (
  SELECT symbol, avg(gain) FILTER (WHERE rn BETWEEN 2 AND 15) AS ag,
         avg(loss) FILTER (WHERE rn BETWEEN 2 AND 15) AS al
  FROM k GROUP BY 1 HAVING count(*) >= 15),
rec(symbol, rn, ag, al) AS (
  SELECT symbol, 15, ag, al FROM init
  UNION ALL
  SELECT k.symbol, k.rn, (13 * rec.ag + k.gain) / 14, (13 * rec.al + k.loss) / 14
  FROM rec JOIN k ON k.symbol = rec.symbol AND k.rn = rec.rn + 1)
SELECT rec.symbol, k.trade_date,
       CASE WHEN al = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1.0 + ag / al) END AS rsi
FROM rec JOIN k USING (symbol, rn)
"""

REALIZED_VOLATILITY_SQL = f"""
WITH t AS (
  SELECT symbol, {_TS}, first(close ORDER BY seq DESC, close DESC NULLS LAST) AS close
  FROM {HISTORY} h GROUP BY 1, 2),
v AS (SELECT *, {day(_TS)} AS trade_date FROM t WHERE {real('close')} AND close > 0),
r AS (SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY {_TS})) AS r
      FROM v)
SELECT symbol, trade_date, count(r) AS n_returns, sqrt(sum(r * r)) AS realized_vol
FROM r GROUP BY 1, 2 HAVING count(r) >= 1
"""

VWAP_DAILY_SQL = f"""
SELECT symbol, {day(_TS)} AS trade_date, sum(volume) AS total_volume,
       CASE WHEN sum(volume) <> 0 THEN sum(close * volume) / sum(volume) END AS vwap
FROM {HISTORY} h WHERE {real('close')} AND {real('volume')}
GROUP BY 1, 2
"""

WEEKLY_CANDLES_SQL = f"""
SELECT symbol, date_trunc('week', {day(_TS)})::DATE AS week_start,
       {FIRST_OPEN} AS open, {nan_max('high')} AS high, {nan_min('low')} AS low,
       {LAST_CLOSE} AS close, {nan_sum('volume')} AS volume,
       count(DISTINCT {day(_TS)}) AS trading_days
FROM {HISTORY} h GROUP BY 1, 2
"""

INTRADAY_RESAMPLE_SQL = f"""
SELECT symbol, to_timestamp((epoch_us({_TS}) // 300000000) * 300) AS window_start,
       {FIRST_OPEN} AS open, {nan_max('high')} AS high, {nan_min('low')} AS low,
       {LAST_CLOSE} AS close, {nan_sum('volume')} AS volume, count(*) AS bars
FROM {HISTORY} h GROUP BY 1, 2
"""

_WEEK_MOVERS = movers_sql(HISTORY + " h", None, weekdays=False, period="week",
                          period_name="week_start")

WEEKLY_TOP_MOVERS_SQL = f"""
SELECT symbol, category, week_start, open_price AS week_open, close_price AS week_close,
       return_pct, gain_rank, loss_rank
FROM ({_WEEK_MOVERS})
"""

_DAY_PRICES = f"""
day_prices AS (
  SELECT symbol, {day(_TS)} AS trade_date, {FIRST_OPEN} AS open_price,
         {LAST_CLOSE} AS close_price, list(DISTINCT category) AS cats
  FROM {HISTORY} h GROUP BY 1, 2
), per_cat AS (
  SELECT symbol, unnest(cats) AS category, trade_date, open_price, close_price
  FROM day_prices
  WHERE {real('open_price')} AND open_price > 0 AND {real('close_price')}
)"""

MARKET_BREADTH_SQL = f"""
WITH {_DAY_PRICES}
SELECT category, trade_date,
       count(*) FILTER (WHERE close_price > open_price) AS advancers,
       count(*) FILTER (WHERE close_price < open_price) AS decliners,
       count(*) FILTER (WHERE close_price = open_price) AS unchanged,
       count(*) AS symbols
FROM per_cat GROUP BY 1, 2
"""

CATEGORY_INDEX_SQL = f"""
WITH {_DAY_PRICES}, r AS (
  SELECT category, trade_date, (close_price - open_price) / open_price AS ret FROM per_cat),
d AS (
  SELECT category, trade_date, count(*) AS members, avg(ret) AS mean_return
  FROM r WHERE {finite('ret')} GROUP BY 1, 2)
SELECT category, trade_date, members, mean_return,
       100.0 * product(1 + mean_return) OVER (PARTITION BY category ORDER BY trade_date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM d
"""

TOP_VOLUME_SYMBOLS_SQL = f"""
SELECT * FROM (
  SELECT category, trade_date, symbol, total_volume,
         rank() OVER (PARTITION BY category, trade_date ORDER BY total_volume DESC) AS volume_rank
  FROM (SELECT category, {day(_TS)} AS trade_date, symbol, sum(volume) AS total_volume
        FROM {HISTORY} h WHERE {real('volume')} GROUP BY 1, 2, 3))
WHERE volume_rank <= 5
"""

_NY = f"timezone('America/New_York', {_TS})"

SESSION_COVERAGE_SQL = f"""
SELECT symbol, category, CAST({_NY} AS DATE) AS session_day,
       count(DISTINCT date_trunc('minute', timezone('UTC', {_TS}))) AS covered_minutes,
       count(DISTINCT date_trunc('minute', timezone('UTC', {_TS}))) / 390.0 AS coverage,
       count(*) AS bars
FROM session_history
WHERE category IN ('stocks', 'etfs') AND isodow({_NY}) <= 5
  AND hour({_NY}) * 60 + minute({_NY}) >= 570 AND hour({_NY}) * 60 + minute({_NY}) < 960
GROUP BY 1, 2, 3
"""

SESSION_VWAP_SQL = f"""
SELECT symbol, CAST({_NY} AS DATE) AS session_day, sum(volume) AS total_volume,
       CASE WHEN sum(volume) <> 0 THEN sum(close * volume) / sum(volume) END AS vwap
FROM {HISTORY} h
WHERE category IN ('stocks', 'etfs') AND {real('close')} AND {real('volume')}
  AND isodow({_NY}) <= 5
  AND hour({_NY}) * 60 + minute({_NY}) >= 570 AND hour({_NY}) * 60 + minute({_NY}) < 960
GROUP BY 1, 2
"""

GAP_FILL_REPORT_SQL = f"""
WITH {KEPT_DAILY}, g AS (
  SELECT *, CASE WHEN day_open > prev_close THEN day_low <= prev_close
                 ELSE day_high >= prev_close END AS filled
  FROM prev
  WHERE prev_close IS NOT NULL AND {real('day_open')} AND day_open <> prev_close)
SELECT symbol, count(*) AS gaps, count(*) FILTER (WHERE filled) AS filled,
       count(*) FILTER (WHERE filled) / count(*) AS fill_rate,
       avg(abs(day_open - prev_close) / prev_close) AS mean_abs_gap
FROM g GROUP BY 1
"""

HOURLY_VOLUME_PROFILE_SQL = f"""
WITH b AS (
  SELECT category, hour({_NY}) AS ny_hour, CAST({_NY} AS DATE) AS d, volume
  FROM session_history
  WHERE category IN ('stocks', 'etfs') AND {real('volume')} AND isodow({_NY}) <= 5
    AND hour({_NY}) * 60 + minute({_NY}) >= 570 AND hour({_NY}) * 60 + minute({_NY}) < 960),
h AS (SELECT category, ny_hour, sum(volume) AS total_volume, count(DISTINCT d) AS days
      FROM b GROUP BY 1, 2)
SELECT category, ny_hour, total_volume, days,
       CASE WHEN sum(total_volume) OVER (PARTITION BY category) <> 0
            THEN total_volume / sum(total_volume) OVER (PARTITION BY category) END AS share
FROM h
"""
