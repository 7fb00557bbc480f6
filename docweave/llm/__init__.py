"""Preparation of language-model training data: filters, near-duplicates, mixing, scoring and token files."""
