"""kilowave: hourly electricity-market analytics and forecasting on Spark.

The package turns landed market-data feed files into a versioned observation
store, aligns many bidding areas on an hourly panel, builds calendar, lag,
rolling and market features, and trains, scores and serves day-ahead price
forecasts.  Every operator is a DataFrame-to-DataFrame function keyed by
bidding area, so scale comes from the number of areas and the length of
history rather than from any single-machine step.

Sub-packages:

* ``sources``   - declared table schemas, feed parsing, the observation store,
                  load planning and model bundles.
* ``functions`` - column expressions (time zones, calendar, market ratios).
* ``operators`` - panel building, gap filling, windows, quality checks,
                  splits, scaling, evaluation and models.
* ``plans``     - composed feature pipelines and the named jobs.
* ``streaming`` - Structured Streaming versions of the ingest, panel and
                  forecast jobs.
"""

SERIES = ("price", "load_forecast", "actual_load", "wind_onshore", "wind_offshore", "solar")
"""The six hourly series of the panel, in panel column order."""

__all__ = ["SERIES"]
