"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing.

Operators take DataFrames and ignore columns they don't reference. When an operator adds a column,
it overwrites any input column with the same name.
"""
