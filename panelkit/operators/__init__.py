"""DataFrame -> DataFrame building blocks.

schema     conform column names to the standard ones
cleaning   parse the raw feed, keep the first row per (location, date), rejects
metrics    seven-row incidence and growth windows per location
reporting  analysis-set restriction, comparisons, latest values, listings
quality    the four data-quality checks and their detail tables
profiling  profiles and sketches of the raw feed
ordering   dense positions in a total order
"""
