"""Structured Streaming loads and live reports over the raw feeds."""
