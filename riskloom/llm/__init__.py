"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Documents are rows with an integer ``doc_id`` and a ``text``;
vectors are rows with an integer ``vec_id`` and an ``embedding``. Operators read only the columns they specify,
so there are no restrictions on other column names.
"""
