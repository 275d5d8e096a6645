"""Readers and writers for input tables, raw text files and versioned outputs."""
