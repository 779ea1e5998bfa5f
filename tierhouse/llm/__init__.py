"""Operators that prepare a text corpus for training a language model.

Each operator takes DataFrames and returns a DataFrame; `queries` applies them to the corpus tables.
Nothing else in the library depends on this package.
"""
