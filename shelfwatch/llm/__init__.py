"""Preparation of training text on Spark: deduplication, cleaning, classification, mixing and sharding.

Every operator takes a DataFrame with the columns of ``documents`` (or
``pages``) and selects the columns it needs first, so further columns of any
name do no harm.
"""
