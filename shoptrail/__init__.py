"""Ingestion, table maintenance and analytics for e-commerce events on Apache Spark."""

__version__ = "0.1.0"
