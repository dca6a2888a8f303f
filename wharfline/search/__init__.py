"""Indexing and search for JSON documents."""
