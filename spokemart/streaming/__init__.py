"""Structured Streaming jobs that incrementally update tables as polls and files arrive."""
