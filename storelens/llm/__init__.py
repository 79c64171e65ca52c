"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them with production parameters to whole tables.  Nothing
outside this subpackage imports it.
"""
