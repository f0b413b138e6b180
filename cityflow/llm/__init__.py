"""Operators for preparing training text: filtering, deduplication, mixing, tokenizing, formatting.

Each module holds one operator over plain DataFrames; ``queries`` applies them to the tables of a
data folder. Nothing else in the library depends on this subpackage.
"""
