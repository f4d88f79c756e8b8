"""Operators: DataFrame-in, DataFrame-out functions."""
