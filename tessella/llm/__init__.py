"""Operators that prepare and filter text for training language models."""
