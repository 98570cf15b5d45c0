"""Operators for preparing language-model training data: filtering, scoring,
near-duplicate detection, source mixing, packing, vector search and archiving.

Every operator takes DataFrames and returns DataFrames (or a fitted model whose
methods return columns).  ``queries`` applies each one to a folder of tables.
"""
