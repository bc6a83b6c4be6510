"""Corpus preparation for language model training: scoring, filtering, deduplication, mixing and sharding.

Operators take DataFrames and read only the columns they specify. Operators that add columns overwrite any input
columns with the same names. ``queries`` applies the operators to a directory of tables.
"""
