"""Structured Streaming jobs over landing order-line uploads."""
