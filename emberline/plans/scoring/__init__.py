"""Scoring and evaluation queries for the saved model."""
