"""Structured Streaming jobs: topic to price table, dedupe, latest prices, load rate and alert state."""
