"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames and, at its end, the job that applies
it to a data folder.  Nothing else in the package imports this subpackage.
"""
