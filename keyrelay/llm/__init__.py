"""Preparing text corpora for model training: filters, deduplication, mixing and output."""
