"""Corpus preprocessing for language model training. The rest of the library does not depend on it.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
Null text is treated as empty. Other columns are only read on request, so names cannot collide.
"""
