"""Preparing text corpora for language-model training: quality, duplicates, leaks, mixing and storage."""
