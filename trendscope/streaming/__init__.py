"""Structured Streaming jobs: trend-file ingest and poll streams with checkpointed state."""
