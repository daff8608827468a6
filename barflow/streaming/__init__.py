"""Structured Streaming jobs over the topic logs and the vendor feed."""
