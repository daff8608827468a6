"""Table writes: day-partitioned stores, replace-day, merge, append."""
