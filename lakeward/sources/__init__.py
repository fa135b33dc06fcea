"""Readers for files, databases, REST endpoints, message brokers and the lake."""
