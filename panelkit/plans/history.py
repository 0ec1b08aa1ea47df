"""Jobs that store what later questions about the past need, so that the feed is not read again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import delivery_summaries, history
from panelkit.plans import feed
from panelkit.session import fresh_dir
from panelkit.sources.publish import store


def panel_history(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store every state of the panel with its period.

    Rebuild a past panel from the stored table with ``operators.history.panel_as_of``.
    """
    periods = history.panel_history(feed.parsed_feed(spark, data_dir))
    return store(periods, output_root or fresh_dir(spark, "results"), "panel_history")


PANEL_HISTORY_SQL = f"""
WITH {feed.PARSED_FEED_SQL},
keyed AS (SELECT * FROM parsed WHERE location IS NOT NULL AND date IS NOT NULL),
moments AS (SELECT DISTINCT location, date, ingested_at FROM keyed),
firsts AS (SELECT m.*, k.new_cases, k.population, k.people_vaccinated FROM moments m
           JOIN keyed k ON k.location = m.location AND k.date = m.date AND k.ingested_at <= m.ingested_at
           QUALIFY row_number() OVER (PARTITION BY m.location, m.date, m.ingested_at ORDER BY k.seq) = 1),
lasts AS (SELECT m.*, k.new_cases AS revised_new_cases, k.population AS revised_population FROM moments m
          JOIN keyed k ON k.location = m.location AND k.date = m.date AND k.ingested_at <= m.ingested_at
               AND k.new_cases IS NOT NULL AND k.population IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY m.location, m.date, m.ingested_at ORDER BY k.seq DESC) = 1),
states AS (SELECT l.location, l.date, l.ingested_at, f.new_cases, f.population,
                  CASE WHEN f.new_cases IS NOT NULL THEN coalesce(f.people_vaccinated, 0) END AS people_vaccinated,
                  l.revised_new_cases, l.revised_population
           FROM lasts l LEFT JOIN firsts f ON f.location = l.location AND f.date = l.date
                AND f.ingested_at = l.ingested_at AND f.new_cases IS NOT NULL AND f.population IS NOT NULL),
begun AS (SELECT * FROM states QUALIFY coalesce(
              (new_cases, population, people_vaccinated, revised_new_cases, revised_population)
              IS DISTINCT FROM lag((new_cases, population, people_vaccinated, revised_new_cases, revised_population))
              OVER (PARTITION BY location, date ORDER BY ingested_at), true))
SELECT * EXCLUDE (ingested_at), ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY location, date ORDER BY ingested_at) AS valid_to
FROM begun
"""


def approx_delivery_spans(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Store one summary per delivery month, and answer every span of months from them."""
    summaries = delivery_summaries.monthly_summaries(feed.parsed_feed(spark, data_dir, ("new_cases",)))
    return delivery_summaries.delivery_spans(
        store(summaries, output_root or fresh_dir(spark, "results"), "delivery_months"))
