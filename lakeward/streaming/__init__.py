"""Structured Streaming sinks, stateful operators and the jobs built from them."""
