"""Prepare language model training data from a document corpus.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else
in the library depends on this package.
"""
