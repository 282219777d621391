"""Structured Streaming jobs. Each builder returns a ``StreamJob`` for the caller to start, catch up or replay."""
