"""Structured Streaming jobs: feed polling, message ingestion into the crash store, and live views over it."""
