"""Query entry points. Each takes a SparkSession, the input directory and optional ``Settings``.

Queries only select the tables, dates and output folder. The transformations are implemented in the
other packages as functions that take and return DataFrames.
"""
