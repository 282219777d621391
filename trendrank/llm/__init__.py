"""Operators that prepare text and embeddings for training language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``; vector operators read ``vec_id`` and
``embedding``. Operators that add columns overwrite input columns of the same name and preserve all others.
"""
