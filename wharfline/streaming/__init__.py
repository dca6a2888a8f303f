"""Structured Streaming jobs that can restart at any point without data loss or duplicates."""
