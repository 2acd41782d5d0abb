"""Preparing text corpora for language-model training: scoring, deduplication, cleaning, tokenizing and search.

Operators take and return DataFrames; :mod:`shoplytics.llm.jobs` runs them over a folder of tables.
"""
