"""Porchlight: audience selection, delivery and monitoring of messaging campaigns on Apache Spark."""

__version__ = "0.1.0"
