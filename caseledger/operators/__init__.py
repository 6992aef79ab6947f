"""Relational operators over ledger tables; DataFrames in, DataFrames out."""
