"""Tillstone: an e-commerce lakehouse on Spark, from CSV ingestion to validated data marts."""

__version__ = "0.2.0"
