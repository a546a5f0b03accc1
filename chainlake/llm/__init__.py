"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents (``doc_id``, ``text``,
``source``) or conversations (``conv_id``, ``turn``, ``role``, ``text``).  Operators read
only the columns they are told to read, so further columns of any name do no harm.
"""
