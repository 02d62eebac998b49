"""Structured Streaming forms of the feed, landing, trend, scoring, model and speed jobs.

Every streaming query keeps a checkpoint per consumer and writes through
``foreachBatch`` sinks that keep each micro-batch apart, so replaying one after
a failure adds nothing.  Readers of those sinks resolve the final state from
the finished micro-batches.
"""
