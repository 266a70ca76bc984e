"""Queries on the sparse per-minute series."""
