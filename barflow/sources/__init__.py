"""Table scans and stream sources."""
