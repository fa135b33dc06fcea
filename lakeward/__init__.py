"""Ingest, protect, validate and store data with Spark, in batch and streaming modes."""

__version__ = "0.2.0"
