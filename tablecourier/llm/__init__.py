"""Preparing text for language-model training: filters, deduplication, mixing and packing."""
