"""Preparing text collections for training language models: cleaning,
filtering, deduplicating, tokenising and packing documents."""
