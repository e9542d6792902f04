"""Preparation of text corpora for training language models: tokens, filters, deduplication, search and packing."""
