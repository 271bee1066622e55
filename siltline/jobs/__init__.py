"""Built-in jobs that create and update the layers of the user activity datasets.

Each takes a SparkSession and a data directory, writes only to a new scratch lake, and returns its result.
"""
