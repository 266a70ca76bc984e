"""Batch jobs that write their results to tables and are safe to rerun after an interruption."""
