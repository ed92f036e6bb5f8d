"""Operators of a text-corpus pipeline: scoring, filtering, de-duplication, mixing, tokenising.

Each operator is a function of DataFrames and settings.  ``queries`` applies
each one to its whole table.
"""
