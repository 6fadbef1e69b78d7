"""Tablewright builds validated tables and reports from raw operational data using Spark.

``functions`` contains column expressions, ``operators`` generic DataFrame transforms, ``sources``
readers and writers, ``plans`` the batch jobs for each subject area, and ``streaming`` the jobs
that incrementally update the same tables as data arrives.
"""
