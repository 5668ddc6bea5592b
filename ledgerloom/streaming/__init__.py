"""Structured Streaming ingest: envelope decoding, micro-batch sinks and stateful monitors."""
