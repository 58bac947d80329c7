"""gridpulse: hourly grid-activity analytics on Apache Spark.

The library turns raw per-cell, per-country-code activity records into an hourly
cell panel and derives rankings, alerts, anomaly scores, features and next-hour
risk predictions for every cell at once.  Every operator is a function from
DataFrames to DataFrames; jobs in :mod:`gridpulse.plans` wire them to tables on
disk.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
