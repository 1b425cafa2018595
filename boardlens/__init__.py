"""Kanban board analytics and delay forecasting on Apache Spark.

The package rebuilds when each task started and finished from a log of column
moves, derives cycle-time and lateness features, profiles assignees, produces
delay reports, trains delay-risk and effort models with Spark ML, and scores
tables or streams of tasks and requests.

Layout:

* ``sources``   declared input schemas, readers and the CSV sink
* ``functions`` column expressions for the date, text and decision rules
* ``operators`` DataFrame-to-DataFrame building blocks
* ``ml``        model estimators, fitted models and model bundles
* ``plans``     end-to-end jobs taking ``(spark, base_dir)``
* ``streaming`` Structured Streaming jobs over the move log and requests
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "ml"]
