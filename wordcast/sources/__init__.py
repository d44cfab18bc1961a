"""Readers and writers for input tables, corpus files, step outputs, sorted files and versioned tables."""
