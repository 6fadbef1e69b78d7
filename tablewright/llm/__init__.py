"""Operators that prepare text for training language models.

Document operators accept any DataFrame with ``doc_id`` and ``text`` columns. They select the
required columns before adding new ones to avoid name collisions. Spark handles all partitioning
and shuffling; within a task, Arrow and NumPy process text in batches of a few megabytes.
"""
