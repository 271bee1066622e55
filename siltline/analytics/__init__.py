"""Analytics queries and models built on the staged events.

Each job takes a SparkSession and a data directory and returns a DataFrame.
"""
