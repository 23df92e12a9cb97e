"""Preparation of text corpora for training language models.

Each module holds one operator that takes and returns DataFrames; `jobs` binds
the operators to the tables of a folder.
"""
