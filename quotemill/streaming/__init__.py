"""Structured Streaming jobs that update tables as new source files arrive."""
