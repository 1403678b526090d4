"""Operators that prepare text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents`` table of a data folder. Nothing else in the
library imports this package.
"""
