"""Batch and streaming sources: Parquet tables, catalog tables, landed files and topics."""
