"""Operators that prepare web text for training language models. Nothing else in the library depends on them.

Each operator takes DataFrames, selects its documented input columns and ignores all others, regardless of their names.
"""
