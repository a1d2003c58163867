"""Predefined jobs over a dataset directory. Each takes a SparkSession and the directory, and returns a DataFrame.

A plan only selects its inputs and passes them to the library. Plans that write their results also take an `output`
directory, which defaults to a scratch directory. A rerun with the same `output` resumes or overwrites its tables.
"""
