"""Readers and writers: legacy text files, broker records, and tables."""
