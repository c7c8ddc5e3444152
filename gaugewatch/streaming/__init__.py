"""Structured Streaming queries. All of them can be stopped and restarted from their checkpoints."""
