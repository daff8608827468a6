"""Whole queries and scheduled jobs.

Every function here takes ``(spark, tables_dir)``: ``tables_dir`` holds the
stored tables (``landed_bars``, ``session_history``, ``crypto_history``,
``quote_messages``, ``vendor_minutes``, ``listings``, ``candle_board``,
``mover_board``), each at ``{tables_dir}/{name}.parquet``. Queries that the
pipeline stores write their table under a fresh folder of the warehouse
(``spark.barflow.warehouse.dir``) and return it read back.
"""
