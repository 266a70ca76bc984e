"""Queries on call volume."""
