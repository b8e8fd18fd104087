"""Preparation of text for training language models.

Each module holds one operator that takes DataFrames, and one job that applies
it to the tables of a folder.  Nothing outside this package imports it.
"""
