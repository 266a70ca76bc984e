"""Queries on idle gaps and cold starts."""
