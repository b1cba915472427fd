"""tidewatch: data-reliability and security-correlation jobs on Spark.

The library turns raw operational feeds (orders, job runs, security logs,
admin changes, token events, warehouse exports) into cleaned layers, graded
quality checks, scored runs, security alerts, time-window correlations,
timelines, reports and retrieval-ready evidence documents.

Every public job is a function from DataFrames to a DataFrame, so Catalyst
sees one declarative plan per result: filters reach the Parquet scan, columns
are pruned, and aggregates run partially before the shuffle.
"""

__version__ = "0.1.0"
