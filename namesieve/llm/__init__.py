"""Preparing text corpora for language-model training.

Each module is one operation over a table of documents, pages or vectors:
extracting page text, packing token sequences, exact nearest-neighbour
search, quality scoring, exact and near duplicates, personal data, token
counts, source mixing and repeated lines. ``jobs`` runs them over a folder of
tables. Nothing else in the library imports this package.
"""
