"""Turn JSON deliveries and message queues into tables, reports and searchable documents."""

__version__ = "0.1.0"
