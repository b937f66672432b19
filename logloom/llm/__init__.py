"""Operators that prepare text corpora and embeddings for training models.

Nothing else in the package imports this subpackage.
"""
