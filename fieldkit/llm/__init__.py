"""Preparation of language-model training text: deduplication, quality, privacy, packing and encoding."""
