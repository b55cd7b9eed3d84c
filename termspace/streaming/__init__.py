"""Structured Streaming jobs that incrementally update tables and models as files arrive."""
