"""Structured Streaming versions of the loads and the fraud alerts.

Every stream reads a folder of delivery files with a fixed schema, keeps a
checkpoint, and writes each micro-batch with ``foreachBatch`` into
partitions (or versions) keyed by the batch id.  A batch replayed after a
failure rewrites exactly its own output, so a restart neither skips nor
repeats a delivery.
"""
