"""Reference SQL (DuckDB) for the cross-symbol statistics.

The correlation reference is the plain self-join of returns per category
and date -- the formulation the Spark plan avoids for its pair blow-up --
which makes it an independent check.
"""

from barflow.plans.sql_parts import KEPT_DAILY

_LISTED = f"""
WITH {KEPT_DAILY}, rets AS (
  SELECT symbol, trade_date, (day_close - prev_close) / prev_close AS r
  FROM prev WHERE prev_close IS NOT NULL),
pairs AS (SELECT DISTINCT symbol, category FROM listings),
listed AS (SELECT p.category, r.symbol, r.trade_date, r.r FROM rets r JOIN pairs p USING (symbol))"""

RETURN_CORRELATION_PAIRS_SQL = f"""
{_LISTED}
SELECT a.category, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN min(a.r) = max(a.r) OR min(b.r) = max(b.r) THEN NULL
            ELSE corr(a.r, b.r) END AS correlation
FROM listed a JOIN listed b
  ON a.category = b.category AND a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY 1, 2, 3 HAVING count(*) >= 10
"""

BETA_TO_CATEGORY_SQL = f"""
{_LISTED}, cat AS (SELECT category, trade_date, avg(r) AS m FROM listed GROUP BY 1, 2)
SELECT l.symbol, l.category, count(*) AS n_days,
       CASE WHEN var_samp(c.m) <> 0 THEN covar_samp(l.r, c.m) / var_samp(c.m) END AS beta
FROM listed l JOIN cat c USING (category, trade_date)
GROUP BY 1, 2 HAVING count(*) >= 10
"""
