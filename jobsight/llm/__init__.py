"""Operators that prepare text for training language models.

Each module holds one operator on plain DataFrames plus the function
``(spark, base_dir)`` that applies it to a stored table.  Nothing else in the
library depends on this subpackage.
"""
