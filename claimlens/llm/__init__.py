"""Operators that prepare text corpora, conversations and embeddings for model training.

Each module holds one operator over Spark DataFrames; ``jobs`` applies them to
the tables of a folder.  Nothing else in the package imports this subpackage.
"""
