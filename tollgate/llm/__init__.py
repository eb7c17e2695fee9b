"""Preparing text corpora for training language models: formatting, cleaning, deduplication,
mixing and tokenising. Nothing else in the library depends on this package."""
