"""Readers and writers: stored tables, CSV text files, candidate feed files."""
