"""Data quality queries for the ingested daily tables."""
