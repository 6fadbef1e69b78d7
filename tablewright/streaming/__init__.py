"""Structured Streaming jobs. Each reuses the corresponding batch job's logic per micro-batch."""
