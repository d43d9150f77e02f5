"""Structured Streaming jobs.

Each job reads a table as a file stream, processes every micro-batch with
``foreachBatch`` and publishes the batch's output through a commit marker
named after the batch id.  A batch replayed after a restart finds its marker
and adds nothing, and the stream checkpoint records the source offsets, so
every input row is applied exactly once.  Results that depend on several
batches (earliest answer per unit, counts per hour, latest hit per query) are
reduced when read, which makes them independent of arrival order and keeps
no unbounded state in the stream.
"""
