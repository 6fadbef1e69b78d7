"""Health statistics on patient records, and basic data profiling for any tabular file."""
