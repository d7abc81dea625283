"""Structured Streaming jobs: tick ingest, minute bars, signals and order recording."""
