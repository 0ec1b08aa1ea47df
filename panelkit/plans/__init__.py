"""Jobs: each takes (spark, data_dir) and returns a DataFrame.

feed         cleaning, metrics, reports, checks and profiles of the daily feed
feed_files   validation, choice, header conformance and loading of feed files
io           CSV publishing and reading
report       the daily report bundle
incremental  merging a batch into a stored clean table
"""
