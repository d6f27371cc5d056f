"""Corpus preparation for language-model training: scans, filters, near-duplicates, search and packing."""
