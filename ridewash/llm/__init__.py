"""Preparation of text corpora and embeddings for training language models.

``queries`` applies each operator to the tables of a folder; the other modules hold the operators.
"""
