"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface, and a thin
job over a folder of tables (``documents``, ``pages``, ``labels``,
``benchmark``) that returns ids, counts and digests of what the operator
produced.
"""
