"""Structured Streaming jobs: checkpointed queries with idempotent per-batch sinks."""
