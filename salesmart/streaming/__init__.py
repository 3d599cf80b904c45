"""Structured Streaming jobs: inbox loaders, upserts and live aggregates."""
