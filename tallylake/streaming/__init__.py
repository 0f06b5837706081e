"""Structured Streaming jobs.

Every job processes all input, including late data, and its result is independent of batch boundaries and restarts.
Spark's state store is used where state is naturally bounded. Elsewhere, bounding it would require a watermark,
which drops late rows, so those jobs store mergeable partial results in Parquet instead.
"""
