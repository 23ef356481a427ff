"""Readers, writers and persistent tables."""
