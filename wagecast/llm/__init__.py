"""Preparing text corpora for language-model training: tokenising, deduplication, filtering and formatting."""
