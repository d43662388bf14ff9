"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write data use a new directory under `spark.checkpoint.dir`, so runs are isolated from
each other. To persist the output, call the underlying job with your own target.
"""
