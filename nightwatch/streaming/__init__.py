"""Structured Streaming jobs: keyed rolling state, detection, sinks and feeds."""
