"""Preparing text corpora for language-model training: quality, copies, leaks, privacy, packing."""
