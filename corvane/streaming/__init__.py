"""Structured Streaming jobs.

Each job takes a streaming DataFrame and the folders for its sink, its
state and its checkpoint.  Progress is recorded in the checkpoint, so a
stopped job resumes without losing or repeating a batch.  Where state is
kept in tables by ``foreachBatch``, every batch writes a new version named
by its batch id and overwrites it if the batch is run again, so a retried
batch leaves the same result as a single run.
"""
