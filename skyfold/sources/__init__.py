"""Readers and writers for the passenger and score tables."""
