"""Structured Streaming jobs: stateful detection, archives, fan-out and upserts."""
