"""Queries on allocated memory."""
