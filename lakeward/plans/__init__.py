"""Batch jobs composed from sources, operators and sinks.

Each job takes a SparkSession and ``data_dir``, the directory of its input tables, and returns a report.
Jobs that write data also take ``lake_dir``, which defaults to a new directory on the cluster's
shared storage. Each ``*_sql`` module reproduces the results of its sibling module in DuckDB SQL,
as an independent reference implementation for the tests.
"""
