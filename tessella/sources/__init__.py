"""Readers, validators and current-version views of the stored tables."""
