"""Readers and writers for annotation exports and lookup tables."""
