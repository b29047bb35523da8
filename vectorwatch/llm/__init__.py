"""Operators for preparing text corpora: filtering, deduplication, tokens, mixing, sharding.

Every operator takes DataFrames and returns DataFrames; ``queries.py`` holds
one runnable job per operator.
"""
