"""Operators that turn a large corpus of documents into training data.

Each module holds one operator on DataFrames; ``jobs`` applies them to the tables
``documents``, ``labels`` and ``conversations`` of a folder.
"""
