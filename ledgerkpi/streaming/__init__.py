"""Structured Streaming jobs that keep ledger tables current as feed rows arrive."""
