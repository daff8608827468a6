"""Reference SQL (DuckDB) for the queries on what follows price moves."""

from barflow.plans.sql_parts import FIRST_OPEN, HISTORY, LAST_CLOSE, day, finite, real

_TS = '"timestamp"'
_RETURNS = f"""
prices AS (
  SELECT symbol, {day(_TS)} AS d, {FIRST_OPEN} AS o, {LAST_CLOSE} AS c, list(DISTINCT category) AS cats
  FROM {HISTORY} h GROUP BY 1, 2
), valid AS (SELECT *, (c - o) / o AS r FROM prices WHERE {real('o')} AND o > 0 AND {real('c')}),
returns AS (SELECT * FROM valid WHERE {finite('r')})"""

MOVER_FOLLOW_THROUGH_SQL = f"""
WITH {_RETURNS}, movers AS (
  SELECT DISTINCT category, symbol, trade_day, 'gainer' AS side FROM mover_board WHERE gain_rank <= 5
  UNION ALL
  SELECT DISTINCT category, symbol, trade_day, 'loser' FROM mover_board WHERE loss_rank <= 5
), followed AS (
  SELECT category, side, (SELECT arg_min(r, d) FROM returns n WHERE n.symbol = m.symbol AND n.d > m.trade_day) AS r
  FROM movers m
)
SELECT category, side, count(*), count(r), avg(r), avg(CASE WHEN r > 0 THEN 1.0 WHEN r <= 0 THEN 0.0 END)
FROM followed GROUP BY 1, 2
"""

CATEGORY_CORRELATION_MATRIX_SQL = f"""
WITH {_RETURNS}, per_cat AS (SELECT unnest(cats) AS cat, d, r FROM returns),
idx AS (SELECT cat, d, avg(r) AS r FROM per_cat GROUP BY 1, 2),
cats AS (SELECT DISTINCT cat FROM idx)
SELECT x.cat, y.cat, count(b.r), CASE WHEN min(CASE WHEN b.r IS NOT NULL THEN a.r END) < max(CASE WHEN b.r IS NOT NULL THEN a.r END)
       AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END
FROM cats x CROSS JOIN cats y JOIN idx a ON a.cat = x.cat LEFT JOIN idx b ON b.cat = y.cat AND b.d = a.d
GROUP BY 1, 2
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH closes AS (
  SELECT symbol, {day(_TS)} AS d, {LAST_CLOSE} AS c FROM {HISTORY} h GROUP BY 1, 2
), numbered AS (
  SELECT *, row_number() OVER w AS n, lag(c, 5) OVER w AS before, lead(c) OVER w AS after
  FROM closes WHERE {finite('c')} AND c > 0 WINDOW w AS (PARTITION BY symbol ORDER BY d)
), steps AS (SELECT *, c > before AS held FROM numbered WHERE n >= 6 AND after IS NOT NULL),
runs AS (SELECT *, held AND NOT coalesce(lag(held) OVER (PARTITION BY symbol ORDER BY d), false) AS starts FROM steps)
SELECT symbol, count(*), count(*) FILTER (held), count(*) FILTER (starts),
       coalesce(product(after / c) FILTER (held), 1), arg_max(after, d) / arg_min(c, d)
FROM runs GROUP BY 1
"""
