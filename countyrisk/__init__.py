"""County power-outage risk analytics on Apache Spark.

The package ingests raw outage readings, cleans them, rolls them up into
county-day measures, derives history features, trains and compares
next-day major-outage classifiers with MLlib, scores county-days and
publishes summaries. Every function takes and returns Spark DataFrames
(or writes Spark tables); nothing routes data through the driver.
"""

__all__ = ["schema", "session"]
