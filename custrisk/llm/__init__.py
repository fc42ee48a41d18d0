"""Operators for preparing language-model training data: deduplication, scoring, tokenising, packing and storage."""
