"""Preparing text corpora for training language models: scoring, filtering, deduplicating, packing."""
