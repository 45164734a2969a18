"""Preparing text corpora for training language models: filters, deduplication, scoring, mixing and sharding."""
