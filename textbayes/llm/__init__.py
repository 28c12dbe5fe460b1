"""Preparing text corpora for language-model training: scoring, cleaning, matching, packing."""
