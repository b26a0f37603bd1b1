"""Preparing text for language-model training: cleaning, deduplication, scoring and formatting."""
