"""Operators that prepare text for training: fingerprints, de-duplication, filters, counts, mixing and packing."""
