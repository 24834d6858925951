"""Structured Streaming pipelines and stateful stream operators."""
