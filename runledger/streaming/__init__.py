"""Structured Streaming jobs: lifecycle views, and incremental loads of arriving files."""
