"""Operators that prepare text corpora for training language models.

They take DataFrames and column names, so they work on any table; ``queries`` applies them to the standard tables.
Nothing else in the library depends on this package.
"""
