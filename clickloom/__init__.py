"""Web analytics on Spark: sessions, web vitals, errors and navigation from a nested event export."""

__version__ = "0.1.0"
