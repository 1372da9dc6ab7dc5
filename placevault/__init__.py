"""Harmonise, enrich, encode and protect nested place records on Apache Spark."""

__version__ = "0.1.0"
