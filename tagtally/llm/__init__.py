"""Preparing text corpora for language-model training: deduplication, scoring,
filtering, search, sharding and packing of whole document tables.

Nothing outside this package imports it.
"""
