"""Restaurant visits: flat file normalization, incremental inserts and reporting."""
