"""Batch writers for the lake, the catalog and databases."""
