"""Preparing text corpora for language-model training: tokenising, filtering, deduplication."""
