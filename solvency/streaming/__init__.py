"""Incremental intake of received statement files with Structured Streaming."""
