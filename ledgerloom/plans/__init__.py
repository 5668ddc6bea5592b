"""Declarative fact specifications and the batch plans built from them."""
