"""Shared fragments of the reference SQL (DuckDB dialect).

Days are UTC whatever the connection's zone. DuckDB does not recognise
every NaN bit pattern in ``isnan`` or comparisons, so NaN is tested through
its text form.
"""


def day(x: str) -> str:
    """UTC date of a timestamp-with-zone column."""
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def day_start(d: str, plus_days: int = 0) -> str:
    """UTC instant at the start of date ``d`` (+ days)."""
    return f"timezone('UTC', CAST({d} AS TIMESTAMP) + INTERVAL {plus_days} DAY)"


def nan(x: str) -> str:
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan%')"


def real(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {nan(x)})"


def finite(x: str) -> str:
    return f"({real(x)} AND abs({x}) < 'Infinity'::DOUBLE)"


def nan_min(x: str) -> str:
    return f"(CASE WHEN bool_or({nan(x)}) THEN 'NaN'::DOUBLE ELSE min({x}) END)"


def nan_max(x: str) -> str:
    return f"(CASE WHEN bool_or({nan(x)}) THEN 'NaN'::DOUBLE ELSE max({x}) END)"


def nan_sum(x: str) -> str:
    return f"(CASE WHEN bool_or({nan(x)}) THEN 'NaN'::DOUBLE ELSE sum({x}) END)"


def real_max(x: str) -> str:
    return f"max(CASE WHEN NOT {nan(x)} THEN {x} END)"


def real_min(x: str) -> str:
    return f"min(CASE WHEN NOT {nan(x)} THEN {x} END)"


FIRST_OPEN = 'first(open ORDER BY "timestamp", seq, open NULLS LAST)'
LAST_CLOSE = f'last(close ORDER BY "timestamp", seq, {real("close")}, close NULLS FIRST)'

HISTORY = "(SELECT * FROM session_history UNION ALL SELECT * FROM crypto_history)"

LATEST_HOT_DAY = (f"(SELECT max({day('\"timestamp\"')}) FROM landed_bars "
                  f"WHERE \"timestamp\" >= TIMESTAMPTZ '2000-01-01 00:00:00+00')")

EPOCH_FLOOR = "TIMESTAMPTZ '2000-01-01 00:00:00+00'"

SESSION_CATS = "'stocks', 'etfs', 'currencies', 'indices'"

# One row per symbol and UTC day over both history tables, kept when the
# close is a real positive price.
KEPT_DAILY = f"""
daily AS (
  SELECT symbol, {day('"timestamp"')} AS trade_date,
         {FIRST_OPEN} AS day_open, {LAST_CLOSE} AS day_close,
         {real_max('high')} AS day_high, {real_min('low')} AS day_low
  FROM {HISTORY} h GROUP BY 1, 2
), kept AS (
  SELECT * FROM daily WHERE {real('day_close')} AND day_close > 0
), prev AS (
  SELECT *, lag(day_close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
  FROM kept
)"""


def movers_sql(source: str, cats: str | None, weekdays: bool, period: str = "day",
               period_name: str = "trade_day") -> str:
    """Top-5 gainers and losers per period and category over ``source``."""
    p = day('"timestamp"') if period == "day" else f"date_trunc('week', {day(chr(34) + 'timestamp' + chr(34))})::DATE"
    cat_filter = f"AND category IN ({cats})" if cats else ""
    day_filter = f"AND isodow({period_name}) BETWEEN 1 AND 5" if weekdays else ""
    return f"""
WITH prices AS (
  SELECT symbol, {p} AS {period_name},
         {FIRST_OPEN} AS open_price, {LAST_CLOSE} AS close_price,
         list(DISTINCT category) AS cats
  FROM {source} GROUP BY 1, 2
), per_cat AS (
  SELECT symbol, unnest(cats) AS category, {period_name}, open_price, close_price,
         (close_price - open_price) / open_price AS return_pct
  FROM prices
  WHERE {real('open_price')} AND open_price > 0 AND {real('close_price')}
), ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY {period_name}, category ORDER BY return_pct DESC) AS gain_rank,
    rank() OVER (PARTITION BY {period_name}, category ORDER BY return_pct ASC) AS loss_rank
  FROM per_cat WHERE {finite('return_pct')} {cat_filter} {day_filter}
)
SELECT symbol, category, {period_name}, open_price, close_price, return_pct,
       CAST(gain_rank AS BIGINT) AS gain_rank, CAST(loss_rank AS BIGINT) AS loss_rank
FROM ranked WHERE gain_rank <= 5 OR loss_rank <= 5
"""


def candles_sql(source: str, extra_where: str = "") -> str:
    return f"""
SELECT symbol, {day('"timestamp"')} AS trade_date,
       {nan_min('low')} AS day_low, {nan_max('high')} AS day_high,
       {FIRST_OPEN} AS day_open, {LAST_CLOSE} AS day_close,
       sum(volume) AS total_volume
FROM {source} {extra_where}
GROUP BY 1, 2
"""
