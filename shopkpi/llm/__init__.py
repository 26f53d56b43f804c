"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, packing.

Nothing else in the library imports this package. Each module holds one operator over
DataFrames; ``jobs`` applies them to a folder of tables.
"""
