"""quarkflow: a PySpark workflow for classifying collision events as signal or background.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers and writers), ``plans`` (table-level jobs)
and ``streaming`` (Structured Streaming jobs).  Every job takes a Spark
session owned by the caller and returns DataFrames.
"""
