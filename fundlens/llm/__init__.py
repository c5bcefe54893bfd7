"""Preparation of text and vector data for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies the
operators to the tables of a data folder. Nothing else in the library uses this package.
"""
