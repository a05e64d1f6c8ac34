"""Corpus preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library imports this package, so it can be left out of a deployment.
"""
