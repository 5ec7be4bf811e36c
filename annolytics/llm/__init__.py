"""Preparation of language-model training text: cleaning, deduplication, scans, tokenising and packing."""
