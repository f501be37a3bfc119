"""Structured Streaming jobs that incrementally update tables as pages, downloads and reports arrive."""
