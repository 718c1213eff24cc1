"""Runnable jobs, by area. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write tables take an ``output`` path and return the data they wrote. If it is omitted,
they write to a new location in the cluster's shared directory.
"""
