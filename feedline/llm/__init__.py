"""Operators that turn a document corpus into training data.

Each module holds one operator on DataFrames; ``queries`` applies them to the
corpus tables. Nothing else in the library imports this subpackage.
"""
