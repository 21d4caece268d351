"""Structured Streaming jobs: incremental file loads and live report metrics."""
