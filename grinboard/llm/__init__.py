"""Corpus preparation for language model training.

Each module contains one DataFrame operator or one shared helper. ``queries`` applies the
operators to a table directory. Nothing else in the library depends on this package.
"""
