"""Validated ingestion and analytics of e-commerce events on Apache Spark."""

__version__ = "0.2.0"
