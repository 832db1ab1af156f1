"""Preparing training text: cleaning, deduplication, search, scoring and mixing of documents."""
