"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, process each text without
truncation, and treat null text as empty. Nothing else in the library depends on this package.
"""
