"""Operators for preparing language-model training text: cleaning, near-duplicate removal,
tokenising and packing.  Nothing outside this package imports it."""
