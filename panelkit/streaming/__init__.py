"""Incremental versions of the jobs: Structured Streaming over arriving feed
rows and landing feed files, and a batch upsert into a stored clean table."""
