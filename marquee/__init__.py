"""Marquee: a cinema chain's sales warehouse on Spark.

Every job is a function that takes a SparkSession and a source (a directory of Parquet tables or a
:class:`marquee.sources.tables.Source`) and returns a DataFrame.
"""

__version__ = "0.1.0"
