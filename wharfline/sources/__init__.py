"""Data sources and sinks: files, queues, catalog tables and exports."""
