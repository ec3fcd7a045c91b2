"""Structured Streaming jobs that update tables and reports exactly once, even across restarts."""
