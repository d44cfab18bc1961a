"""Incremental updates to published counts and word lists."""
