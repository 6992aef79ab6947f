"""Readers: stored tables, feed files, staging CSV and key lists."""
