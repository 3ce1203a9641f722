"""Structured Streaming jobs that update lakehouse tables as files arrive."""
