"""Preparing text corpora for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame that
runs as Spark tasks over the whole input. ``jobs`` applies the operators to a
folder of Parquet tables. Operators whose work is done in Python functions
need this package on the workers (``--py-files`` or an installed package).
"""
