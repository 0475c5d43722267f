"""demandcast: per-series demand forecasting on Spark.

The library lands raw point-of-sale lines once, rolls them up into one daily
series per store and item, fits a multiplicative trend-and-seasonality model
to every series in parallel, and scores forecasts, prediction requests and
accuracy metrics with plain Spark column expressions.

Subpackages:

* ``sources``   -- table readers, the land-once rule, table writers.
* ``functions`` -- column-level building blocks (strict parsing, model scoring).
* ``operators`` -- DataFrame-to-DataFrame operators (history, fit, evaluation...).
* ``plans``     -- jobs over a folder of tables, one per named query.
* ``streaming`` -- Structured Streaming versions of the feed and request jobs.
"""

__version__ = "0.4.0"
