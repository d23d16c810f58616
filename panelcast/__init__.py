"""panelcast: prepare, forecast and evaluate large panels of time series on Spark.

Layout
------
``sources``    readers for the stored tables, raw files and the versioned stores
``functions``  column expressions (time arithmetic, parsing, error metrics)
``operators``  DataFrame -> DataFrame building blocks (quality, cohort, grid,
               features, models, forecasting, evaluation)
``plans``      whole queries over a folder of stored tables, ``(spark, data_dir)``
``streaming``  Structured Streaming jobs (panel merge, hourly meter totals, refresh)
"""

__version__ = "0.1.0"
