"""Domain-independent DataFrame operators.

Each operator gives exact results on skewed keys and documents how it handles the skew.
Column names that start with an underscore are reserved for internal use.
"""
