"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents or web pages and
a job that applies it to the stored tables.  Nothing else in the library
imports this package.
"""
