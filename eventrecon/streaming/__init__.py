"""Structured Streaming versions of the ingest and loss-monitor jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off; sinks are either Spark's exactly-once file sink or
``foreachBatch`` writes keyed by batch id, which a replayed batch overwrites
instead of appending to.
"""
