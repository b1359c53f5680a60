"""Structured Streaming versions of the counting jobs.

Sources are directories that files keep arriving in: Parquet files of the edit
feed, or text files of edit logs and corpora.  Every query keeps its progress in
a checkpoint location, so a restart after a stop resumes from saved progress
without losing or repeating input, and every sink write is idempotent per
micro-batch id, so a replayed batch replaces its own output instead of adding to
it.

A streaming query fixes its number of state partitions (``spark.sql.shuffle.partitions``
at its first start) for the life of its checkpoint; choose it for the expected
state size before the first start.
"""
