"""Operators that prepare text corpora for training: filters, near-duplicates, mixing, encoding."""
