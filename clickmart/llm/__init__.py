"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames, names the columns it reads and returns only its own columns,
so further columns of the input, whatever their names, never get in its way.
"""
