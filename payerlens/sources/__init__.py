"""Readers and writers: stored tables, raw CSV extracts, CSV export and policy text."""
