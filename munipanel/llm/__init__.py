"""Corpus preparation for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library imports this package.
"""
