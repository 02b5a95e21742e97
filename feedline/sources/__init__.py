"""Readers: the given tables, the landing log of uploads, and real CSV files."""
