"""Preparation of training text: filtering, deduplication, mixing, packing, search.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables of a folder.
"""
