"""Shared column expressions. They run in the JVM and support batch and streaming DataFrames."""
