"""Stockwarden: a retail inventory lake on Spark, with data quality built into every load."""

__version__ = "0.1.0"
