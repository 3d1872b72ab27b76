"""Operators for preparing text corpora: language, duplicates, leaks, secrets, tokens and scores."""
