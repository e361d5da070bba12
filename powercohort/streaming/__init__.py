"""Structured Streaming jobs: event ingestion and incrementally maintained sessions and cohorts."""
