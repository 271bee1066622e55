"""Structured Streaming jobs that ingest files as they arrive and incrementally update tables from RAW rows."""
