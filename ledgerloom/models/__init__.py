"""Learned scores over the fact's inputs: approval model and fraud-detail anomaly scores."""
