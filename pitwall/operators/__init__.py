"""Operators on DataFrames: deduplication, ranking and keyed change-feed operators."""
