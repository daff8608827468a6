"""Reference SQL (DuckDB) for topic-log and vendor-feed queries.

Decoding JSON with the exact rules of the decoder (bare NaN, strict
types) has no DuckDB equivalent, so decode-based queries have none here.
"""

from barflow.plans.sql_parts import real

DEDUPE_REPLAYED_MESSAGES_SQL = "SELECT DISTINCT * FROM quote_messages"

MESSAGE_OFFSET_AUDIT_SQL = """
SELECT topic, topic_part, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) AS records, count(DISTINCT log_offset) AS distinct_offsets,
       count(*) - count(DISTINCT log_offset) AS replayed,
       max(log_offset) - min(log_offset) + 1 - count(DISTINCT log_offset) AS holes
FROM quote_messages GROUP BY 1, 2
"""

_VENDOR = 'v.symbol, v."Datetime", v."Open", v."High", v."Low", v."Close", v."Volume", v.fetched_at'

TAG_UNIVERSE_SQL = f"""
SELECT {_VENDOR}, p.category
FROM vendor_minutes v JOIN (SELECT DISTINCT symbol, category FROM listings) p
  ON v.symbol = p.symbol
"""

_NY = "timezone('America/New_York', fetched_at)"

MARKET_HOURS_GATE_SQL = f"""
SELECT * FROM ({TAG_UNIVERSE_SQL})
WHERE category = 'crypto_currency'
   OR (isodow({_NY}) <= 5
       AND hour({_NY}) * 60 + minute({_NY}) >= 570
       AND hour({_NY}) * 60 + minute({_NY}) < 960)
"""

_PREFER = ('"Datetime" DESC NULLS LAST, fetched_at DESC NULLS LAST, '
           + ", ".join(f"CASE WHEN {real(chr(34) + c + chr(34))} THEN \"{c}\" END DESC NULLS LAST"
                       for c in ("Close", "Volume", "Open", "High", "Low")))

POLL_SNAPSHOTS_SQL = f"""
SELECT window_start, symbol, "Datetime", "Open", "High", "Low", "Close", "Volume", fetched_at
FROM (
  SELECT *, to_timestamp((epoch_us(fetched_at) // 60000000) * 60) AS window_start,
         row_number() OVER (PARTITION BY symbol, epoch_us(fetched_at) // 60000000
                            ORDER BY {_PREFER}) AS rn
  FROM vendor_minutes) WHERE rn = 1
"""

TOPIC_MINUTE_COUNTS_SQL = """
SELECT topic, to_timestamp((epoch_us(broker_ts) // 60000000) * 60) AS window_start,
       count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS null_values,
       count(DISTINCT key) AS keys
FROM quote_messages GROUP BY 1, 2
"""

LIVE_FEED_JOB_SQL = f"""
SELECT date_trunc('second', "Datetime"), symbol, "Open", "High", "Low", "Close", "Volume", category
FROM ({MARKET_HOURS_GATE_SQL})
"""
