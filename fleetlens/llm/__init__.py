"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface and the report query
built on it.  All of them take plain DataFrames or a tables folder that holds
``documents``, ``labels``, ``benchmark`` and ``embeddings``.
"""
