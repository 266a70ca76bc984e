"""Queries on execution latency."""
