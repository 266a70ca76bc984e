"""Queries that build and profile the feature matrix."""
