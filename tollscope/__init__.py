"""Audit a road toll from taxi trip records using Apache Spark."""

__version__ = "0.1.0"
