"""barflow: one-minute OHLCV bar analytics on Spark.

The package turns raw price-bar feeds (vendor fetches, topic logs of JSON
messages, the hot table the stream writes) into archived history, daily
candles and top-mover rankings, plus a set of market analytics over them.
Every job is a DataFrame plan: Catalyst chooses the physical strategy, and
Python runs only inside Arrow-batched tasks where no built-in expresses the
work.

Layout:
  functions/  column expressions (days, market hours, NaN-aware aggregates,
              JSON codec)
  sources/    table scans and stream sources
  sinks/      partitioned table writes: replace-day, merge, append, rejects
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole queries and scheduled jobs, each a function of
              (spark, tables_dir)
  streaming/  Structured Streaming jobs over the topic logs and vendor feed
"""

__version__ = "0.1.0"
