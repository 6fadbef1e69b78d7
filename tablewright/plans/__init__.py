"""Batch jobs, with one package per subject area.

In each package, ``queries`` runs the jobs on a folder of input tables, and ``duckdb_sql`` provides
independent reference implementations in plain SQL that the tests compare against.
"""
