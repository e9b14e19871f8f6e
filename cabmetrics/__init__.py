"""cabmetrics: daily taxi-trip and weather analytics on Apache Spark.

The library lands monthly trip files and stored daily-weather API responses,
loads them into raw tables, cleans them into staging views, builds a daily KPI
mart joined to weather, and answers the question the mart exists for: does bad
weather change taxi demand?

Layout:

* ``functions``  column expressions (rounding, trip features, weather labels)
* ``sources``    readers for trip files, weather payloads and the landing log
* ``operators``  DataFrame -> DataFrame transformations (staging, mart, quality,
                 insights, statistics)
* ``plans``      jobs with side effects: landing, raw tables, mart storage,
                 export, incremental merge, and the ``(spark, source_dir)`` jobs
* ``streaming``  Structured Streaming versions of the loads and aggregates
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
