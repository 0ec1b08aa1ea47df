"""panelkit: Spark jobs for daily case reporting per location.

The library cleans a raw daily feed (one text row per received line) into a
panel keyed by (location, date), derives rolling per-capita incidence and a
week-over-week growth factor, builds side-by-side comparisons and latest-value
summaries, profiles the raw data, runs data-quality checks, and publishes the
results.  Every step is a DataFrame transformation that Spark plans and
distributes; nothing is collected to the driver except tiny configuration
values such as the members of one analysis set.

Layout:
    functions/  Column -> Column expressions (trimming, parsing, rounding).
    operators/  DataFrame -> DataFrame building blocks.
    sources/    Readers and writers (tables, CSV, candidate feed files).
    plans/      One job per published query, taking (spark, data_dir).
    streaming/  Incremental versions of the jobs over an arriving feed.
"""

__version__ = "0.1.0"
