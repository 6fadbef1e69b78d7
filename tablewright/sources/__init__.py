"""Readers and writers: Parquet inputs, CSV, JDBC, folders of files and versioned table sets."""
