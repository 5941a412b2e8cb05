"""Cauris: analytics for cross-border money transfers, on Apache Spark."""

__version__ = "0.1.0"
