"""Reusable DataFrame transformations.

Row-wise transformations work on both batch and streaming DataFrames. Cross-row transformations
handle data skew: no key, however many rows it has, needs to be processed by a single task.
"""
