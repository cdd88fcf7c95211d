"""Readers and writers: stored tables, text lines, JSON lines, CSV files and versioned tables."""
