"""Batch jobs that load, join, validate, maintain and query warehouse tables."""
