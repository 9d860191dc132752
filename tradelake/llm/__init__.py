"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator with its own parameters; ``jobs`` applies them to
the tables of a data folder. Nothing else in the library imports this package.
"""
