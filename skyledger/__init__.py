"""skyledger: an hourly, per-place climate history and its star-schema mart, on Spark.

The library crawls an archive service by date blocks, flattens the JSON answers,
merges them into a deduplicated history, builds daily facts with dimensions and
summary views, and publishes the mart as Parquet, CSV or JDBC tables. Every step
is a DataFrame transformation, so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
